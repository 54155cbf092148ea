"""Language identification by compression.

For every language a sample of labelled text becomes a zstandard dictionary. A text is compressed
once with each dictionary, and the language whose dictionary makes it smallest is its own, since
that one already holds most of its words. The lead over the runner-up tells how sure that is.

Whole texts count: they are compressed in chunks, so that a long text cannot teach the compressor
its own words and drown the dictionary's. Only the labelled samples, of bounded size, reach the
driver; documents are judged where they lie, without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwatch.llm.frames import read_corpus, with_computed

SAMPLES = 256
SAMPLE_CHARS = 512
CHUNK_BYTES = 4096
LEVEL = 5
UNKNOWN = "und"
MIN_MARGIN = 0.01
RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("margin", T.DoubleType())])

# Marks and digits tell languages apart less than letters do, and junk is full of them.
NOT_LETTERS = bytes(range(33, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


def _content(text: str) -> bytes:
    return text.lower().encode().translate(None, NOT_LETTERS)


def learn_dictionaries(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    samples: int = SAMPLES,
    sample_chars: int = SAMPLE_CHARS,
) -> dict[str, bytes]:
    """A dictionary per language from at most ``samples`` texts each, ``sample_chars`` from every one.

    Each language's texts are dealt into ``samples`` groups by checksum, and each group gives its first. So
    copies count once, the groups spread over many tasks, and the same corpus gives the same dictionaries
    however it is stored. The checksum also sets the place in a text. Rows without text or language are left out.
    """
    text = F.col(text_col)
    order = F.xxhash64(text)
    start = F.pmod(order, F.greatest(F.length(text) - sample_chars, F.lit(1)).cast("long")).cast("int") + 1
    taken = labelled.where(text.isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"),
        F.pmod(order, F.lit(samples)).alias("number"),
        F.struct(order.alias("order"), F.substring(text, start, F.lit(sample_chars)).alias("sample")).alias("piece"),
    )
    rows = taken.groupBy("lang", "number").agg(F.min("piece").alias("first")).select("lang", "first.order", "first.sample").collect()
    found: dict[str, list[str]] = {}
    for row in sorted(rows):
        found.setdefault(row.lang, []).append(row.sample)
    return {lang: _content(" ".join(texts)) for lang, texts in found.items()}


class Classifier:
    """Compressed sizes of a text with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = LEVEL):
        import zstandard

        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=level)
            parameters = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, level=level, **parameters).compress

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its lead, the share by which the runner-up is larger (0 to 1).

        Equal sizes go to the first language by name. A text without a letter is unknown.
        """
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        content = _content(text)
        chunks = [content[i : i + CHUNK_BYTES] for i in range(0, len(content), CHUNK_BYTES)] or [b""]
        sizes = sorted((sum(len(compress(c)) for c in chunks), lang) for lang, compress in self.compressors.items())
        (least, lang), (second, _) = sizes[0], (sizes + [(2 * sizes[0][0], "")])[1]
        return lang, 1 - least / second


def with_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", name: str = "language") -> DataFrame:
    """Adds a struct column: ``lang`` and ``margin``. Only the text is looked at.

    ``lang`` is ``und`` for a null text and one without letters. Rows are judged one by one, and
    other columns pass through.
    """

    def start():
        classify = Classifier(dictionaries).classify

        def judge(texts: pa.Array) -> pa.Array:
            langs, margins = zip(*map(classify, texts.to_pylist())) if len(texts) else ((), ())
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(margins, pa.float64())], ["lang", "margin"])

        return judge

    return with_computed(docs, [text_col], start, RESULT, name)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out.

    ``rejected`` marks texts whose language leads by too little to be relied on.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.margin").alias("score"),
        (F.col("language.margin") < MIN_MARGIN).alias("rejected"),
    )
