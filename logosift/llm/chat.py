"""Chat logs folded into final messages and rendered for training, with DataFrame functions only.

A log is a table of events (conv_id, seq, message, kind, role, text):

* ``message`` opens a message, with its role and the first of its text;
* ``delta`` adds text to it, as a streamed answer does;
* ``edit`` replaces what it said so far;
* ``regenerate`` does too, and drops all messages that were opened after it.

Rendered conversations mark each turn with control strings.  Where a text holds
one itself, a backslash after its first character makes it harmless, and reading
the turns back takes that backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Our own control strings and those of other common templates, after their first character.
_CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"
_FIRST = r"(<|\[)"


def escape(text: Column) -> Column:
    """``text`` with a backslash more in each control string, which may already hold some."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _CONTROL, r"$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the messages that remain of each conversation, in order.

    Repeated events count once.  A null text or role is empty, and a null seq comes
    before all others.  Events without a conv_id form one conversation with a null id.
    """
    seq = F.coalesce("seq", F.lit(-(1 << 63)))
    known = events.select("conv_id", "message", seq.alias("seq"), "kind", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    restarts = F.col("kind").isin("message", "edit", "regenerate")
    messages = known.groupBy("conv_id", "message").agg(
        F.min("seq").alias("position"), F.min_by("role", F.when(F.col("kind") == "message", F.col("seq"))).alias("role"),
        F.max(F.when(restarts, F.col("seq"))).alias("restart"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"),
        F.sort_array(F.collect_set(F.struct("seq", "text"))).alias("parts"))
    # A message is gone when one before it was generated anew after this one was opened.
    before = Window.partitionBy("conv_id").orderBy("position", "message").rowsBetween(Window.unboundedPreceding, -1)
    current = F.filter("parts", lambda p: p["seq"] >= F.coalesce("restart", "position"))
    return (messages.withColumn("_anew", F.max("regenerated").over(before))
            .where(F.col("_anew").isNull() | (F.col("_anew") < F.col("position")))
            .select("conv_id", "position", F.coalesce("role", F.lit("")).alias("role"),
                    F.concat_ws("", F.transform(current, lambda p: p["text"])).alias("text")))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation of ``messages`` (conv_id, position, role, text).

    ``loss_spans`` are the code points (start, end) of the texts of ``learned_role``,
    the only part of ``formatted`` that a model learns to produce.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(SAYS))
    turns = messages.select("conv_id", "position", "role", head.alias("head"), escape(F.col("text")).alias("said"))
    length = F.length("head") + F.length("said") + F.lit(len(CLOSE))
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(length).over(so_far) - length + F.length("head")
    placed = turns.select("conv_id", "position", F.concat("head", "said", F.lit(CLOSE)).alias("turn"),
                          (F.col("role") == learned_role).alias("learned"), start.alias("start"),
                          (start + F.length("said")).alias("end"))
    grouped = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "turn", "learned", "start", "end"))).alias("turns"))
    return grouped.select(
        "conv_id", F.concat_ws("", F.transform("turns", lambda t: t["turn"])).alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""
    def turn(raw: Column) -> Column:
        said = F.split(F.substr(raw, F.lit(len(OPEN) + 1)), F.lit(r"<\|im_sep\|>"), F.lit(2))
        return F.struct(unescape(said[0]).alias("role"), unescape(said[1]).alias("text"))
    return F.transform(F.filter(F.split(formatted, r"<\|im_end\|>"), lambda raw: raw != ""), turn)


def format_report(rendered: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from rendered conversations."""
    turns = rendered.withColumn("turns", read_turns())
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))))
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        learned.alias("_learned"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"), "formatted_chars")
