"""Quality rules with a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements and one integer whose
bits say which rules failed. A policy is a versioned choice of rules (a mask), so changing what is
kept, or asking what each rule costs, only reads the ledger again and never the texts.

All of it is built-in column functions over single rows: no shuffle, whatever the size of a
document or source.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.llm.frames import free_name, read_corpus

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Each rule by name: when a document fails it, given the measurements. The order fixes the bits.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 20 * n_words",
    "echoed_words": "100 * n_echoes > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of what to reject: documents that fail any of the named rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeat_words(hashes: Column) -> Column:
    """Words in windows that occur twice or more, given one hash per word.

    Windows are hashed; only if some hash repeats are they sorted with their places, so that equal
    ones meet. Each repeated window then adds the words up to the next one's start.
    """
    n_windows = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))
    windows = F.transform(
        F.slice(hashes, F.lit(1), n_windows),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))),
    )

    def covered(places: Column) -> Column:
        steps = F.transform(
            places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda w, i: (w["hash"] == F.get(ordered, i + 1)["hash"])
            | ((i > 0) & (w["hash"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"])),
        )
        return _let(F.array_sort(F.transform(again, lambda w: w["place"])), covered)

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            _let(F.array_sort(placed), repeated)
        )

    return _let(windows, count)


def _echoes(hashes: Column) -> Column:
    """Words that are the same as the word before them."""
    same = F.filter(hashes, lambda h, i: (i > 0) & (h == F.get(hashes, F.greatest(i - 1, F.lit(0)))))
    return F.size(same).cast("long")


def _let(value: Column, body) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_ledger(docs: DataFrame, text_col: str = "text", name: str = "ledger") -> DataFrame:
    """Adds one struct column: ``failed`` (the failure bits) and the measurements of the rules.

    Words are runs of anything but ASCII white space. A null text counts as one without words. The
    other columns pass through, so repeated rows, null ids and an empty table need no special care.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    measures = _let(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            _let(
                F.transform(t["words"], lambda w: F.xxhash64(w)),
                lambda h: F.struct(_repeat_words(h).alias("in_windows"), _echoes(h).alias("echoes")),
            ).alias("repeats"),
        ),
    )
    held = free_name(docs, "measures")
    measured = docs.withColumn(held, measures)
    places = {m: f"`{held}`.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")}
    places |= {"n_repeat_words": f"`{held}`.repeats.in_windows", "n_echoes": f"`{held}`.repeats.echoes"}
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES.values()):
        for measure, place in places.items():
            rule = re.sub(rf"\b{measure}\b", place, rule)
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    ledger = F.struct(bits.alias("failed"), *(F.col(place).alias(m) for m, place in places.items()))
    return measured.withColumn(free_name(measured, name), ledger).drop(held)


def fails(failed: Column, policy: Policy) -> Column:
    """Whether failure bits make a document fail a policy."""
    return failed.bitwiseAND(F.lit(policy.mask)) != 0


def ablations(ledger: DataFrame, policy: Policy = STANDARD, failed: str = "failed") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    One pass over failure bits: equal bit patterns are counted first, so at most one row per
    pattern is shuffled.
    """
    patterns = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules))
    each = patterns.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_by_it_alone"),
    )


def document_quality(spark: SparkSession, data_dir: str, policy: Policy = STANDARD) -> DataFrame:
    """The ledger of all documents and which of them the policy keeps."""
    ledger = with_ledger(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "ledger.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(F.col("failed"), BASE).alias("base_failed"),
        (~(fails(F.col("failed"), BASE) | fails(F.col("failed"), policy))).alias("kept"),
        "n_lines", "n_echoes", "failed",
    )
