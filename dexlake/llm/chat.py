"""Chat logs as training text.

A log holds events: a message starts, streamed deltas extend it, an edit
replaces it, a regeneration clears it for new deltas.  The events of each
message are folded in sequence into its final text.  The messages of a
conversation are then rendered with a template that marks every turn, along
with the places whose text a model is to learn.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events that discard what a message said before.
RESETS = ["start", "edit", "regenerate"]

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
LEARNED_ROLE = "assistant"

# Control strings of this template and of other common ones.  Inside texts, each
# gets one backslash more after its first character, so that none is left as it is.
CONTROL = r"(\|im_start\||\|im_end\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([<\[])(\\*)" + CONTROL), F.lit(r"$1\\$2$3"))


def unescaped(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text)


def turns_as_events(turns: DataFrame) -> DataFrame:
    """One ``start`` event for each row ``conv_id, turn, role, text``, in the order of turns."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        "conv_id", F.row_number().over(order).cast("bigint").alias("message"), F.lit("start").alias("kind"), "role", "text"
    ).withColumn("seq", F.col("message"))


def fold(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conv_id, message, role, text``.

    ``events`` has ``conv_id, message, seq, kind, role, text``.  ``kind`` is
    ``start``, ``delta``, ``edit`` or ``regenerate``; others are ignored.  An
    event delivered twice (same ``seq`` of a message) counts once.  A message
    has the role that its latest event with a role names.  Null texts are empty.
    """
    key = ["conv_id", "message"]
    event = F.max(F.struct("kind", "role", F.coalesce("text", F.lit("")).alias("text"))).alias("event")
    once = events.where(F.col("kind").isin(*RESETS, "delta")).groupBy(*key, "seq").agg(event).select(*key, "seq", "event.*")
    resets = F.sum(F.col("kind").isin(RESETS).cast("int")).over(Window.partitionBy(*key).orderBy("seq"))
    parts = F.array_sort(F.collect_list(F.struct("seq", "text")))["text"]
    versions = once.withColumn("version", resets).groupBy(*key, "version").agg(
        F.array_join(parts, "").alias("text"), F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("named")
    )
    return versions.groupBy(*key).agg(
        F.coalesce(F.max("named")["role"], F.lit("")).alias("role"), F.max_by("text", "version").alias("text")
    )


def render(messages: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted`` and ``learned``.

    ``learned`` lists the stretches of ``formatted`` under the loss mask, as
    start and end in code points: the escaped texts of the assistant.
    """
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    head, rest = TURN.split("{role}")
    middle, tail = rest.split("{text}")
    parts = messages.select(
        "conv_id", "message", (F.col("role") == LEARNED_ROLE).alias("learn"), F.concat(F.lit(head), role, F.lit(middle)).alias("head"), text.alias("body")
    ).withColumn("size", F.char_length("head") + F.char_length("body") + len(tail))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.char_length("head")
    placed = parts.withColumn("start", start).withColumn("end", F.col("start") + F.char_length("body"))
    turn = F.struct("message", F.concat("head", "body", F.lit(tail)).alias("turn"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.array_sort(F.collect_list(turn))["turn"], "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("learn"), F.struct("start", "end")))).alias("learned"),
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    found = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(unescaped(role), unescaped(text)) for role, text in found]


def digests(rendered: DataFrame) -> DataFrame:
    """What the rendered text and its loss mask hold, read back from them."""

    @F.udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint", useArrow=True)
    def read(formatted: str, learned: list) -> tuple:
        turns = read_turns(formatted)
        loss = "".join(unescaped(formatted[start:end]) for start, end in learned)
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        sha = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, loss)]
        return len(turns), sha[0], len(loss), sha[1], len(formatted)

    return rendered.select("conv_id", read("formatted", "learned").alias("read")).select("conv_id", "read.*")
