"""Chat formatting: every assistant turn becomes a training example of its own.

The context of an example is everything said before it, and only its reply is trained on. The
contexts of one conversation are prefixes of one text, so they are stored once: an example holds
the part its context adds to the example before it. The data grows with the turns, not with their
square; ``full_examples`` writes the contexts out where a trainer needs them whole.

Template: ``<turn ROLE>`` and a line break, the text, ``</turn>`` and a line break. If a text or
role itself spells ``<turn`` or ``</turn``, a backslash is put behind the ``<``, also if some are
there already; taking one away restores it. Everything else is left as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN = r"(?s)<turn ([^\n]*)>\n(.*?)</turn>\n"


def escape(text: Column) -> Column:
    """Marks control strings in a text so that they cannot be taken for the template's own."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def opening(role: Column) -> Column:
    """The template before a turn's text. Line breaks in a role are written ``\\n``, backslashes doubled."""
    plain = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit("<turn "), escape(plain), F.lit(">\n"))


CLOSING = "</turn>\n"


def expand_examples(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = TRAINED_ROLE,
) -> DataFrame:
    """One row per example: the reply of one trained turn and the context it adds.

    Columns: ``conv_id``, ``example`` (from 0), ``added_context`` (template text since the example
    before), ``reply`` (escaped text under the loss mask), ``closing`` (template text behind it),
    ``context_chars`` (length of the whole context) and ``n_turns`` (turns it adds, the reply
    included). Turns after the last reply form a final row whose ``reply`` is null: nothing of it is
    trained on.

    Turns are ordered by ``turn`` (null first), then role and text, and repeated rows are repeated
    turns. A null role or text is an empty one. Other columns are ignored; no turns give no rows.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    trained = F.col("role") == trained_role
    written = said.withColumn("opening", opening(F.col("role"))).withColumn("escaped", escape(F.col("text")))
    chars = F.length("opening") + F.length("escaped") + len(CLOSING)
    placed = written.select(
        "conv_id",
        F.coalesce(F.sum(trained.cast("long")).over(before), F.lit(0)).alias("example"),
        F.row_number().over(order).alias("place"),
        F.coalesce(F.sum(chars.cast("long")).over(before), F.lit(0)).alias("chars_before"),
        "opening",
        "escaped",
        trained.alias("trained"),
    )
    context = F.when(F.col("trained"), F.col("opening")).otherwise(F.concat("opening", "escaped", F.lit(CLOSING)))
    parts = F.array_sort(F.collect_list(F.struct("place", context.alias("context"))))
    return placed.groupBy("conv_id", "example").agg(
        F.array_join(F.transform(parts, lambda p: p["context"]), "").alias("added_context"),
        F.max(F.when(F.col("trained"), F.col("escaped"))).alias("reply"),
        F.max(F.when(F.col("trained"), F.lit(CLOSING))).alias("closing"),
        F.max(F.col("chars_before") + F.when(F.col("trained"), F.length("opening")).otherwise(chars)).alias("context_chars"),
        F.count("*").alias("n_turns"),
    )


def full_examples(examples: DataFrame, with_rest: bool = False) -> DataFrame:
    """Examples with their contexts written out: ``conv_id``, ``example``, ``context``, ``reply``.

    ``with_rest`` adds conversations' final rows without a reply, where turns follow the last one. The
    size grows with the square of a conversation's length.
    """
    earlier = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.concat("added_context", F.coalesce("reply", F.lit("")), F.coalesce("closing", F.lit("")))
    history = F.array_join(F.collect_list(whole).over(earlier), "")
    written = examples.select("conv_id", "example", F.concat(history, F.col("added_context")).alias("context"), "reply")
    return written if with_rest else written.where("reply IS NOT NULL")


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: all turns, and the text under the loss mask.

    Takes ``full_examples``, with the rest. The turns are parsed from the template text of the last
    example, whose context holds all before it, and the trained text is that of every example.
    """
    whole = F.concat("context", F.coalesce(F.concat("reply", F.lit(CLOSING)), F.lit("")))
    gathered = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("formatted"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
    )
    formatted = gathered.select(
        "conv_id",
        "formatted",
        F.array_join(F.transform("replies", lambda p: unescape(p["reply"])), "").alias("trained"),
    )
    roles = F.regexp_extract_all("formatted", F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all("formatted", F.lit(TURN), F.lit(2))
    parsed = formatted.select("conv_id", "formatted", "trained", roles.alias("roles"), texts.alias("texts"))

    def plain_role(role: Column) -> Column:
        halves = F.transform(F.split(unescape(role), r"\\\\"), lambda h: F.replace(h, F.lit("\\n"), F.lit("\n")))
        return F.array_join(halves, "\\")

    turns = F.zip_with("roles", "texts", lambda r, t: F.concat(plain_role(r), F.lit("\n"), unescape(t), F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("roles").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
