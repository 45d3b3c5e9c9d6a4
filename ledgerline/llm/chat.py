"""Conversations rebuilt from an event log and rendered for training.

A chat service logs what happens to a message, not the message: it is opened, text
streams in as deltas, and edits or regenerations replace what was there.  The log is
folded into final messages, then each conversation is rendered with a template whose
control strings cannot occur inside a text, and with the character spans that count
towards the loss.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# A backslash takes the meaning from the "|" of "<|", from a line break in a role, and from itself.
_SPECIAL, _ESCAPED = re.compile(r"\\|(?<=<)\|"), re.compile(r"\\(.)", re.S)
_TURN = re.compile(re.escape(OPEN) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(CLOSE) + "\n", re.S)


def escape(text: str) -> str:
    return _SPECIAL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the (start, end) of each text to learn."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = OPEN + escape(role).replace("\n", "\\\n") + "\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE + "\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message_id, position, role, text``: what is left of each message.

    ``events`` has ``conv_id, message_id, sequence, kind, role, text``.  ``open`` starts
    a message, ``delta`` appends its text, ``edit`` replaces the text so far and
    ``regenerate`` clears it.  ``position`` is the sequence of the message's first event
    and ``role`` its last role that is not null.

    An event delivered twice counts once.  Of different events with one sequence number
    ``open`` comes first, the others go by kind, then text; events without a number come
    before all others.  A null text is empty, a null conversation or message id is an
    id of its own, and kinds other than these change nothing."""
    work_dir(events.sparkSession)
    replaces = F.col("kind").isin("open", "edit", "regenerate")
    adds = F.when(F.col("kind").isin("open", "delta", "edit"), F.coalesce("text", F.lit(""))).otherwise("")
    later = F.coalesce(F.col("kind") != "open", F.lit(True)).alias("later")
    event = F.struct("sequence", later, "kind", adds.alias("text"))
    log = events.select("conv_id", "message_id", "sequence", "kind", "role", "text").distinct()
    folded = log.groupBy("conv_id", "message_id").agg(
        F.min("sequence").alias("position"), F.array_sort(F.collect_list(event)).alias("events"),
        F.max(F.when(replaces, F.struct("sequence", later, "kind"))).alias("since"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("sequence", "role")))["role"].alias("role"))
    last = F.expr("filter(events, e -> since is null or struct(e.sequence, e.later, e.kind) >= since)")
    return folded.select("conv_id", "message_id", "position", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def _rendered(batches):
    for batch in batches:
        rows = [render([(m["role"], m["text"]) for m in messages]) for messages in batch.column(1).to_pylist()]
        spans = pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in rows],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([text for text, _ in rows], pa.string()), spans],
                                         ["conv_id", "formatted", "loss_spans"])


def formatted_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for every conversation of an event log.

    Messages are in order of their first event.  ``loss_spans`` are character offsets
    (start, end) of the assistant's texts in ``formatted``.  See ``final_messages`` for
    nulls and repeated events."""
    message = F.struct("position", F.col("message_id").cast("string").alias("message_id"), "role", "text")
    whole = final_messages(events).groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))
    id_type = events.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(_rendered, f"conv_id {id_type}, formatted string, loss_spans array<struct<start: long, end: long>>")
