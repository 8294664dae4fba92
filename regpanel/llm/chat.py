"""Rebuilds conversations from an event log and renders them as training text.

Everything here is built from Spark's own expressions. A rendered turn reads
``### role: text</turn>`` and a line feed. Inside texts, the two control strings get a
backslash in the middle, so a text can never open or close a turn, and taking one backslash
out of the same places restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """The text with its control strings broken up by a backslash."""
    return F.regexp_replace(F.regexp_replace(text, r"###(\\*) ", r"###$1\\ "), r"<(\\*)/turn>", r"<$1\\/turn>")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(F.regexp_replace(text, r"###(\\*)\\ ", r"###$1 "), r"<(\\*)\\/turn>", r"<$1/turn>")


def final_messages(events: DataFrame) -> DataFrame:
    """Folds an event log into the messages that stand at its end.

    Events have ``conv_id``, ``message`` (the message's position), ``seq`` (order of the
    events of a conversation), ``event``, ``role`` and ``text``:

    - ``start`` opens a message with a first piece of text, ``delta`` appends a piece;
    - ``edit`` replaces the text so far;
    - ``regenerate`` discards the text so far and every later message begun before it.

    Returns ``conv_id``, ``message``, ``role`` (of the message's first event that has one,
    else empty) and ``text``. Null texts count as empty; unknown events append. Events of
    equal ``seq`` are taken in the order of event and text; repeated rows count as often as
    they occur. A null conv_id is a conversation of its own; nulls in ``message`` and ``seq`` sort first.
    """
    event = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    resets = "filter(sequence(1, size(log)), i -> log[i - 1].event IN ('edit', 'regenerate'))"
    standing = f"slice(log, coalesce(array_max({resets}), 1), size(log))"
    folded = folded.select(
        "conv_id",
        "message",
        F.expr("coalesce(get(filter(log, e -> e.role IS NOT NULL), 0).role, '')").alias("role"),
        F.expr(f"array_join(transform({standing}, e -> e.text), '')").alias("text"),
        F.expr("log[0].seq").alias("begun"),
        F.expr("array_max(transform(filter(log, e -> e.event = 'regenerate'), e -> e.seq))").alias("regenerated"),
    )
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    discarded = F.coalesce(F.col("begun") < F.max("regenerated").over(before), F.lit(False))
    return folded.withColumn("discarded", discarded).filter("NOT discarded").select("conv_id", "message", "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """One training text per conversation of an event log (see :func:`final_messages`).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the places of assistant texts in
    ``formatted`` as ``start`` and ``end`` in characters, end exclusive, on which a model is
    trained. Roles are URL-encoded, which leaves the usual ones as they are.
    """
    head = F.concat(F.lit("### "), F.url_encode("role"), F.lit(": "))
    body = escape(F.col("text"))
    turns = final_messages(events).select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
    length = F.length("head") + F.length("body") + len(TURN_END)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = (F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")).alias("start")
    turn = F.concat("head", "body", F.lit(TURN_END)).alias("turn")
    turns = turns.select("conv_id", F.struct(start, "role", turn, F.length("body").alias("size")).alias("turn"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    spans = "transform(filter(turns, t -> t.role = 'assistant'), t -> struct(t.start AS start, t.start + t.size AS end))"
    return ordered.select(
        "conv_id",
        F.expr("array_join(transform(turns, t -> t.turn), '')").alias("formatted"),
        F.expr(spans).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and trained texts that a formatted conversation holds.

    Takes the result of :func:`format_conversations` and returns ``conv_id``, ``turns`` (array
    of ``role`` and ``text``), ``loss_text`` (the unescaped texts under the loss spans, joined)
    and ``formatted``.
    """
    parts = F.split("formatted", TURN_END)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, ": ", 1)
        role, text = F.url_decode(F.substr(head, F.lit(5))), unescape(F.substr(part, F.length(head) + 3))
        return F.struct(role.alias("role"), text.alias("text"))

    def trained(span: Column) -> Column:
        start, length = span["start"] + 1, span["end"] - span["start"]
        return unescape(F.substr("formatted", start.cast("int"), length.cast("int")))

    return formatted.select(
        "conv_id",
        F.transform(parts, turn).alias("turns"),
        F.array_join(F.transform("loss_spans", trained), "").alias("loss_text"),
        "formatted",
    )
