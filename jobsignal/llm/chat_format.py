r"""Formatting conversations as one training text each, with a loss mask.

Grammar::

    conversation := turn*
    turn         := "### " role ": " text " </turn>\n"

A deterministic parser reads the text back. A turn is first rendered as it
is; if the parser does not return exactly the role and text it came from,
because they hold control strings, the turn is rendered again with them
escaped: ``\`` as ``\b``, ``<`` as ``\l`` and, in roles, ``:`` as ``\c``. The
parser undoes these three everywhere, so a text that happens to hold one of
them conflicts as well and is escaped too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.common import column, text_or_empty

START, MIDDLE, END = "### ", ": ", " </turn>\n"


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    """Undo escaping. Every backslash of an escaped text starts a pair, so the order of the pairs does not matter but for ``\\b``."""
    for pair, plain in (("\\l", "<"), ("\\c", ":"), ("\\b", "\\")):
        text = F.replace(text, F.lit(pair), F.lit(plain))
    return text


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MIDDLE), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(START) + 1)), MIDDLE, 1)
        text = F.substr(piece, F.length(role) + F.lit(len(START) + len(MIDDLE) + 1))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    pieces = F.split(formatted, END, -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, conv_col="conv_id", turn_col="turn", role_col="role", text_col="text",
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, length) in code points for the text of each
    turn whose role is ``learn_from``, as it stands in ``formatted``. Turns
    come in the order of their number, NULL first; equal numbers by role,
    then text, and repeated rows stay. NULL roles and texts count as empty,
    rows without a conversation id form one conversation, other columns are
    ignored, and an empty table gives an empty result.
    """
    plain = turns.select(column(conv_col).alias("conv"), column(turn_col).alias("turn"),
                         text_or_empty(role_col).alias("role"), text_or_empty(text_col).alias("text"))
    as_it_is = parse(render(F.col("role"), F.col("text")))
    same = (F.size(as_it_is) == 1) & (as_it_is[0]["role"] == F.col("role")) & (as_it_is[0]["text"] == F.col("text"))
    checked = plain.withColumn("same", same)
    written_role = F.when(F.col("same"), F.col("role")).otherwise(F.replace(_escaped(F.col("role")), F.lit(":"), F.lit("\\c")))
    written_text = F.when(F.col("same"), F.col("text")).otherwise(_escaped(F.col("text")))
    rendered = checked.select("conv", "turn", "role", "text", written_role.alias("r"), written_text.alias("t")) \
        .select("conv", "turn", "role", "text", render(F.col("r"), F.col("t")).alias("piece"),
                (F.length("r") + F.lit(len(START) + len(MIDDLE))).alias("lead"), F.length("t").alias("size"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = rendered.select("conv", F.row_number().over(order).alias("place"), "piece",
                             F.when(F.col("role") == learn_from, F.struct(
                                 (F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                                  - F.length("piece") + F.col("lead")).cast("int").alias("start"),
                                 F.col("size").alias("length"))).alias("span"))
    turns_in_order = F.array_sort(F.collect_list(F.struct("place", "piece", "span")))
    return (placed.groupBy("conv").agg(turns_in_order.alias("turns"))
            .select(F.col("conv").alias(conv_col), F.array_join(F.col("turns.piece"), "").alias("formatted"),
                    F.array_compact(F.col("turns.span")).alias("loss_spans")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def read_back(formatted: DataFrame, conv_col="conv_id") -> DataFrame:
    """Sizes and digests of what formatted conversations say when parsed again."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select(column(conv_col).alias(conv_col), "formatted", parse(F.col("formatted")).alias("turns"),
                             loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
            .select(conv_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
