"""Chat logs rebuilt into final conversations and rendered for training.

A log has one row per event, in the order of ``sequence``:

* ``message``: a complete message, which replaces parts streamed before it.
* ``delta``: the next part of a streamed message.
* ``edit``: a new text for a message, which later deltas continue.
* ``regenerate``: the message and all after it are dropped; what follows in
  the log for the same message is its new version.

``rebuild_messages`` folds the events; ``render`` writes each conversation
with marked turns.  Control strings inside texts get a backslash after their
first character (one more if there already are some), so that a rendered text
holds no marks but the template's own and every text can be read back exactly.

All of it is DataFrame expressions.  A conversation becomes one value, so the
longest one must fit into an executor's memory.

Defined results: null texts and roles count as empty; repeated events count
each time; events that tie in sequence are ordered by role and text, complete
messages first; null kinds are messages; a null conversation id is an id of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What must not appear inside a text: the marks of this and of other common chat templates.
_CONTROL = r"(?:\|[A-Za-z_]+\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def rebuild_messages(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) from a log with conv_id, sequence, message, kind, role, text."""
    log = events.select("conv_id", "sequence", "message", F.coalesce("kind", F.lit("message")).alias("kind"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    since = Window.partitionBy("conv_id").orderBy(F.col("sequence").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    restarted = F.min(F.when(F.col("kind") == "regenerate", F.struct("message"))).over(since)
    # A restart drops what came before it in the log, not itself; its own text opens the new version.
    kept = log.withColumn("restart", restarted).where(
        F.col("restart").isNull() | (F.struct("message") < F.col("restart"))
        | ((F.col("kind") == "regenerate") & (F.struct("message") == F.col("restart"))))
    order = ["sequence", F.col("kind") != "message", "role", "text"]
    later = Window.partitionBy("conv_id", "message").orderBy(F.struct(*order).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    # New texts replace all before them, complete messages only parts; what is left of the parts belongs to the last one.
    current = (kept.withColumn("rewritten", F.count_if(F.col("kind").isin("edit", "regenerate")).over(later))
               .withColumn("completed", F.count_if(F.col("kind") == "message").over(later))
               .where("rewritten = 0 and (kind = 'message' or completed = 0)"))
    parts = F.sort_array(F.collect_list(F.struct(F.col("sequence"), order[1].alias("part"), "role", "text")))
    return current.groupBy("conv_id", "message", "completed").agg(parts.alias("parts")).select(
        "conv_id", "message", F.col("parts")[0]["sequence"].alias("sequence"), F.col("parts")[0]["role"].alias("role"),
        F.array_join(F.col("parts.text"), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and its segments (text, loss).

    The segments in order make up ``formatted``; ``loss`` marks what a model
    is trained to write, which is the text of the assistant's turns.
    """
    turns = F.sort_array(F.collect_list(F.struct("message", "sequence", "role", "text")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(ROLE_END)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))))
    return (messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    closed = F.split(formatted, r"<\|im_end\|>")
    parts = F.transform(F.slice(closed, 1, F.size(closed) - 1), lambda turn: F.split(turn, r"<\|im_sep\|>"))
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring(p[0], len(TURN_START) + 1, 1 << 30)).alias("role"), unescape(p[1]).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) and describe them by what can be read back.

    Returns per conversation its number of turns, a digest of roles and texts,
    size and digest of the text under the loss mask, and the rendered size.
    """
    events = conversations.select("conv_id", F.col("turn").alias("sequence"), F.col("turn").alias("message"),
                                  F.lit("message").alias("kind"), "role", "text")
    read = render(rebuild_messages(events)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learnt"))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
