r"""Chat formatting that survives a grammar round trip.

The grammar of a formatted conversation, a sequence of turns:

    conversation = { "<s>[INST]" role "[/INST]" text "</s>" }

A conversation is rendered as it is and parsed back.  Where the turns read back
differ from the source, since a text holds control strings of its own, it is
rendered again with those escaped: ``[INST]`` becomes ``[\INST]``, ``[\INST]``
becomes ``[\\INST]``, and the parser takes one backslash away.  All steps are
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.frames import saved

OPEN, SAYS, CLOSE = "<s>[INST]", "[/INST]", "</s>"
CONTROL = r"(?=/?s>|/?INST\])"  # what follows the bracket of a control string
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    """Put a backslash into each control string, and one more into those that have some."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def render(turns: Column, content=lambda text: text) -> Column:
    """Each turn as formatted text."""
    return F.transform(turns, lambda t: F.concat(F.lit(OPEN), content(t["role"]), F.lit(SAYS), content(t["text"]), F.lit(CLOSE)))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation."""
    parts = F.split(formatted, CLOSE)

    def turn(part: Column) -> Column:
        said = F.instr(part, SAYS)
        role = F.substr(part, F.lit(len(OPEN) + 1), F.greatest(said - len(OPEN) - 1, F.lit(0)))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, said + len(SAYS))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for every conversation (columns ``conv_id``, ``turn``, ``role``, ``text``).

    Rows are taken by ``turn``, nulls first, then by role and text.  Repeated
    rows are kept; a null role or text is empty; rows without ``conv_id`` are
    one conversation.  ``loss_spans`` holds start and length, in characters, of
    each assistant's text in ``formatted``: what a model learns to write.
    """
    rows = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    turns = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns")
    source = conversations.groupBy("conv_id").agg(rows.alias("rows")).select("conv_id", turns)

    def same(parts: Column) -> Column:
        return parse(F.array_join(parts, "")).cast(TURNS) == F.col("turns").cast(TURNS)

    plain, escaped = render(F.col("turns")), render(F.col("turns"), escape)
    parts = F.when(same(plain), plain).when(same(escaped), escaped).otherwise(F.raise_error(F.lit("a conversation can't be read back")).cast("array<string>"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["part"])
        text = F.length(turn["part"]) - F.instr(turn["part"], SAYS) - len(SAYS) - len(CLOSE) + 1
        span = F.array(F.struct((start - len(CLOSE) - text).alias("start"), text.alias("length")))
        return F.struct(start.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    both = F.zip_with("turns", "parts", lambda turn, part: F.struct(turn["role"].alias("role"), part.alias("part")))
    return source.withColumn("parts", parts).select(
        "conv_id", F.array_join("parts", "").alias("formatted"), F.aggregate(both, nothing, add, lambda s: s["spans"]).alias("loss_spans")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, from the formatted text and its loss spans alone.

    ``conv_id, n_turns, turns_sha256`` (role and text of each turn, a line end
    after each), ``loss_chars, loss_sha256`` (the unescaped text under the loss
    spans) and ``formatted_chars``.
    """
    turns = F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))), "")
    return formatted.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def check_format(conversations: DataFrame) -> DataFrame:
    """Format conversations, write them to the shared folder and report what is read back."""
    return read_back(saved(format_conversations(conversations), "formatted"))
