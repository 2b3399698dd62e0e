"""Conversations of any known layout as canonical turns, and as training text with a loss mask."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """A record layout: its leaf fields, those that may be missing, and the turns in SQL."""

    name: str
    fields: tuple[str, ...]
    optional: tuple[str, ...]
    turns: str


LAYOUTS = (
    Layout("messages", ("messages.content", "messages.role"), (),
           "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout("exchange", ("conversations.from", "conversations.value"), (),
           "transform(conversations, m -> struct(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
           "ELSE m.`from` END AS role, m.value AS text))"),
    Layout("instruction", ("instruction", "output"), ("input", "system"),
           "filter(array(struct('system' AS role, {system} AS text), struct('user' AS role, "
           "concat_ws('\\n\\n', instruction, {input}) AS text), struct('assistant' AS role, output AS text)), "
           "t -> t.role != 'system' OR t.text IS NOT NULL)"),
    Layout("prompt", ("completion", "prompt"), (),
           "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    Layout("preference", ("chosen", "prompt"), ("rejected",),
           "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, chosen AS text))"),
)


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; the elements of an array stand under the array's own path."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix)
    if isinstance(schema, T.StructType):
        return sorted(p for f in schema.fields
                      for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def canonical_turns(records: DataFrame, id_columns: list[str], layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``id_columns``, ``layout`` and ``turns`` (role, text) of records whose layouts differ from row to row.

    A record's fingerprint is the hash of the nested field paths it fills, looked up among the fingerprints of
    ``layouts``; each names the expression that makes the turns.  An empty list of messages fills its paths.  Fields
    that no layout knows (scores, dates) do not count.  Records that match no layout have a null layout and null
    turns, so that they can be inspected.  Null roles and texts become empty.
    """
    known = {f for layout in layouts for f in (*layout.fields, *layout.optional)}
    there = [p for p in field_paths(records.select(*[c for c in records.columns if c not in id_columns]).schema)
             if p in known]
    filled = F.concat_ws("\n", *[F.when(F.col(f"`{p.split('.')[0]}`").isNotNull(), F.lit(p)) for p in there])
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        if not set(layout.fields) <= set(there):
            continue
        extra = [o for o in layout.optional if o in there]
        some = [[o for k, o in enumerate(extra) if n >> k & 1] for n in range(1 << len(extra))]
        match = F.col("_print").isin([fingerprint([*layout.fields, *more]) for more in some])
        absent = {o: o if o in there else "CAST(NULL AS STRING)" for o in layout.optional}
        name = F.when(match, F.lit(layout.name)).otherwise(name)
        turns = F.when(match, F.expr(layout.turns.format(**absent)).cast(TURNS)).otherwise(turns)
    plain = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                  F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn("_print", F.md5(filled)).select(*id_columns, name.alias("layout"), plain.alias("turns"))


def rows_to_records(rows: DataFrame) -> DataFrame:
    """One record of the messages layout per conversation, from rows of (conv_id, turn, role, text).

    Rows stand in the order of turn, then role and text; repeated rows stay.  A conversation is one training example,
    so its rows have to meet in one place.
    """
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("content"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_t")).select(
        "conv_id", F.transform("_t", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
        .alias("messages"))


def escape(text: Column) -> Column:
    """A text without control strings: each ``<|``, also if escaped before, gets one more backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_in(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``turns`` with ``segments`` (text, loss) in place of the turns: in order they make up the training text.

    Each turn is written as start mark, role, new line, escaped text, end mark, new line.  Only the texts of
    ``trained_role`` carry the loss.
    """
    def segments(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), _role_out(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    return turns.withColumn("segments", F.flatten(F.transform("turns", segments))).drop("turns")


def training_text(formatted: str = "segments") -> Column:
    return F.array_join(F.transform(formatted, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns written in a training text, as they were before escaping."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        _role_in(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)\A[^\n]*\n(.*)<\|im_end\|>\n\z", 1)).alias("text")))


def read_loss(formatted: str = "segments") -> Column:
    """The unescaped text under the loss mask, with nothing between its parts."""
    return F.array_join(F.transform(F.filter(formatted, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_digest(rows: DataFrame) -> DataFrame:
    """Formats conversations given as rows and returns digests of what the output holds, read back from it."""
    made = format_turns(canonical_turns(rows_to_records(rows), ["conv_id"])).withColumn("_text", training_text())
    made = made.withColumns({"_turns": read_turns(F.col("_text")), "_loss": read_loss()})
    flat = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", "layout", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(flat.cast("binary"), 256).alias("turns_sha256"), F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("_text").cast("long").alias("formatted_chars"))
