r"""Chat formatting that can be read back without loss.

A conversation is rendered turn by turn as
``<|im_start|>role\ntext<|im_end|>\n``.  A deterministic parser splits at the end
marks and takes off the start mark and the role.  A text that holds the start of
a control string, or that the parser would not return unchanged, is escaped and
rendered again, after which it does come back unchanged.
Escaping puts one more backslash between ``<`` and ``|`` wherever only
backslashes lie between them; reading takes one away.  A line break inside a
role, which would end the role early, becomes the control string ``<|br|>``.

The loss mask covers the texts of assistant turns as rendered.  Everything is a
built-in Spark expression.

Defined cases: a null text or role is empty; rows with equal turn numbers are
ordered by role and text; a row without conversation id belongs to the
conversation with a null id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"


def escape(text: Column) -> Column:
    """One more backslash inside everything that reads like the start of a control string."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END), F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"\Q" + END + "\\E\n", -1), lambda p: p != "")
    body = lambda p: F.substr(p, F.lit(len(START) + 1))
    line = lambda p: F.instr(body(p), "\n")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(F.substr(body(p), F.lit(1), line(p) - 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substr(body(p), line(p) + 1)).alias("text")))


def _safe(text: Column, as_role: bool) -> Column:
    """The text as it is if it survives a round trip, else escaped."""
    written = F.replace(escape(text), F.lit("\n"), F.lit(BREAK)) if as_role else escape(text)
    turn = parse_turns(render(text, F.lit("")) if as_role else render(F.lit(""), text))
    back = F.get(turn, F.lit(0))[("role" if as_role else "text")]
    return F.when(~F.contains(text, F.lit("<|")) & (F.size(turn) == 1) & (back == text), text).otherwise(written)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``.  ``loss_spans`` are the
    first character (from 0) and length of each assistant text in ``formatted``.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = rows.select("conv_id", "turn", "role", "text", _safe(F.col("role"), True).alias("head"), _safe(F.col("text"), False).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (written.withColumn("rendered", render(F.col("head"), F.col("body")))
              .withColumn("place", F.row_number().over(order))
              .withColumn("end", F.sum(F.length("rendered").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    start = F.col("end") - F.length("body") - len(END) - 1
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "rendered", span.alias("span")))).alias("turns"))
    return grouped.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"),
                          F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")
