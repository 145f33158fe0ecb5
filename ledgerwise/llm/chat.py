"""Rebuild conversations from their event logs and format them for training.

A log holds messages and what happened to them later: streamed deltas, edits and
regenerations.  Events are folded per turn, so one endless conversation spreads
over many tasks, and the final messages are rendered in parts of a bounded number
of turns.

The template writes a turn as ``<|role|>text</s>``.  Strings in a text that a chat
template or tokenizer could take for control marks get a backslash after their
first character; reading removes it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</s>"
# <| and <s> </s>, [INST] [/INST]: what follows their first character.
_AFTER_ANGLE, _AFTER_BRACKET = r"(?=\||/?s>)", r"(?=/?INST\])"
_CONTROL = rf"(?:<\\*{_AFTER_ANGLE}|\[\\*{_AFTER_BRACKET})"
_ESCAPED = rf"(?:(<\\*)\\{_AFTER_ANGLE}|(\[\\*)\\{_AFTER_BRACKET})"
# Characters that would end a role early, and how roles write them.
_ROLE_CODES = (("%", "%25"), ("|", "%7C"), ("<", "%3C"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, message, role, text) of a conversation log.

    Events have ``conv_id``, ``turn``, ``seq`` (order within the log), ``kind``,
    ``role`` and ``text``.  A ``message`` opens a message of its turn, a ``delta``
    adds to it, an ``edit`` replaces its text, and ``regenerate`` discards the text
    so that later deltas start anew.  Other kinds count as deltas.  Several messages
    of one turn, repeated ones included, all stay, numbered from 1 in ``message``;
    changes without a message before them make a message 0.  Null texts are empty,
    events with equal ``seq`` are ordered by kind, role and text.
    """
    log = Window.partitionBy("conv_id", "turn").orderBy("seq", F.col("kind") != "message", "kind", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    kind = F.coalesce("kind", F.lit("delta"))
    numbered = events.select(
        "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"),
        F.count("*").over(log).alias("place"),
        F.count_if(kind == "message").over(log).alias("message"),
        F.count_if(kind.isin("message", "edit", "regenerate")).over(log).alias("version"),
    )
    folded = numbered.groupBy("conv_id", "turn", "message").agg(
        F.min_by("role", "place").alias("role"),
        F.max("version").alias("latest"),
        F.sort_array(F.collect_list(F.struct("place", "version", "text"))).alias("texts"),
    )
    live = F.filter("texts", lambda t: t["version"] == F.col("latest"))
    return folded.select("conv_id", "turn", "message", "role", F.array_join(live["text"], "").alias("text"))


def format_chats(messages: DataFrame, turns_per_part: int = 64, trained_role: str = "assistant") -> DataFrame:
    """Render messages: (conv_id, part, formatted, loss_spans).

    A part holds the turns from ``part * turns_per_part`` on, so rows stay small
    however long a conversation is; turns without a number form a part of their own.
    ``loss_spans`` are the places (start from 0, length; in code points) of the texts
    to learn from, those of ``trained_role``, without the marks around them.  Null
    roles are empty.
    """
    role = F.coalesce("role", F.lit(""))
    for plain, code in _ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    text = escape(F.coalesce("text", F.lit("")))
    turns = messages.select(
        "conv_id", "turn", "message", F.floor(F.col("turn") / turns_per_part).alias("part"),
        F.concat(F.lit("<|"), role, F.lit("|>")).alias("head"), text.alias("body"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "message").rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("head") + F.char_length("body") + len(TURN_END)
    placed = turns.withColumn("before", F.coalesce(F.sum(size).over(so_far), F.lit(0)))
    parts = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct(
        "before", F.concat("head", "body", F.lit(TURN_END)).alias("rendered"), "trained",
        (F.col("before") + F.char_length("head")).alias("start"), F.char_length("body").alias("length")))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["length"]))
    return parts.select("conv_id", "part", F.array_join(F.col("turns.rendered"), "").alias("formatted"),
                        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "|>", 1)
        role = F.substr(head, F.lit(3))
        for plain, code in reversed(_ROLE_CODES):
            role = F.replace(role, F.lit(code), F.lit(plain))
        return F.struct(role.alias("role"), unescape(F.substr(piece, F.char_length(head) + 3)).alias("text"))

    pieces = F.split(formatted, TURN_END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"])))


def digest(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row each with digests of turns and trained text."""
    read = parts.select(
        "conv_id", "part", F.char_length("formatted").alias("chars"), read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("part", said.alias("said"), "loss"))).alias("parts"))
    said, loss = (F.array_join(F.col(f"parts.{name}"), "") for name in ("said", "loss"))
    return whole.select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def formatted_digest(conversations: DataFrame) -> DataFrame:
    """Format whole conversations given as plain turns, and digest what reading them back gives."""
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    return digest(format_chats(fold_events(events)))
