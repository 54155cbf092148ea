"""Language identification: accuracy on documents it has not learned from, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sendwatch.llm import language


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = language.document_languages(spark, sf001).join(truth, "doc_id")
    assert rows.count() == truth.count()
    right = rows.where("held_out AND n >= 40").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    assert rows.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    assert rows.where(f"held_out AND n >= 40 AND score < {language.MIN_MARGIN}").count() <= 2


def test_odd_rows(odd_documents, no_documents):
    dictionaries = {"aa": b"plain line of text with words ", "bb": b"zz yy xx ww vv uu "}
    rows = language.with_language(odd_documents, dictionaries, name="text").collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row[-1].lang == "und") != has_letter
    assert language.with_language(no_documents, dictionaries).count() == 0
    assert language.learn_dictionaries(no_documents) == {}
    assert {r[-1].lang for r in language.with_language(odd_documents, {}).collect()} == {"und"}


def test_samples_are_bounded(odd_documents):
    learned = language.learn_dictionaries(odd_documents, samples=2, sample_chars=10)
    assert set(learned) == {"en"} and len(learned["en"]) <= 21


def test_copies_count_once_in_any_layout(spark):
    # Made-up texts; one of them is repeated many times.
    texts = [f"text number {i} with words" for i in range(40)] + ["the very same text"] * 60
    rows = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")
    learned = language.learn_dictionaries(rows.repartition(7), samples=16)
    assert learned == language.learn_dictionaries(rows.coalesce(1).orderBy("text"), samples=16)
    assert learned["aa"].count(b"very same") <= 1
