"""Conversations rebuilt from messages that quote one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.components import connected_components
from stayledger.session import materialize


#: A line such as "On Monday Ann wrote:" that introduces a quote one level deeper; the second group
#: tells that the quote follows, maybe after blank lines.
_INTRODUCTION = r"(?m)^((?:[ \t]*>)*)[ \t]*On .{1,200} wrote:[ \t]*\r?\n(?=(?:[ \t>]*\r?\n)*\1[ \t]*>)"
_QUOTED_LINE = r"(?m)^[ \t]*>.*(?:\r?\n|\z)"
_BLANK_ENDS = r"\A(?:[ \t]*\r?\n)+|\s+\z"


def own_text(text: Column) -> Column:
    """What a message says itself: its lines without quotes, their introductions and blank lines at
    both ends. Everything else stays as written, indentation and blank lines included."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, _INTRODUCTION, ""), _QUOTED_LINE, ""), _BLANK_ENDS, "")


def message_passages(messages: DataFrame) -> DataFrame:
    """Each message's passages: (message_id, thread_id, sent, passage, level, text).

    A passage is a run of lines of one quote level, the number of ``>`` marks before them, without
    a blank line. Lines that introduce a quote are left out.
    """
    text = F.regexp_replace("text", _INTRODUCTION, "")
    lines = messages.select("message_id", "thread_id", "sent", F.posexplode(F.split(text, "\r?\n")).alias("line", "raw"))
    mark = F.regexp_extract("raw", r"^(?:[ \t]*>)*", 0)
    lines = lines.select(
        "message_id", "thread_id", "sent", "line",
        (F.length(mark) - F.length(F.replace(mark, F.lit(">"), F.lit("")))).alias("level"),
        F.trim(F.substring("raw", F.length(mark) + 1, F.length("raw"))).alias("words"),
    )
    order = Window.partitionBy("message_id", "thread_id", "sent").orderBy("line")
    breaks = (F.col("words") == "") | (F.lag("words").over(order) == "") | (F.lag("level").over(order) != F.col("level"))
    numbered = lines.withColumn("breaks", F.coalesce(breaks, F.lit(True)).cast("int")).withColumn("passage", F.sum("breaks").over(order))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("line", "words"))), lambda x: x["words"])
    return numbered.where("words <> ''").groupBy("message_id", "thread_id", "sent", "passage", "level").agg(
        F.array_join(ordered, "\n").alias("text")
    )


def quoted_originals(passages: DataFrame) -> DataFrame:
    """(message_id, parent_id): the message that each quoting message answers.

    Passages are compared by the hashes of their words, as a whole and by line and sentence, so a
    quote of a part is found too. A quoted wording comes from the latest earlier message of the
    thread that says it itself. The least deeply quoted ones decide; among the messages these come
    from, the one with the most quoted text, then the latest. One sorted pass over each wording
    finds the originals, however many messages share it.
    """
    parts = F.concat(F.array("text"), F.split("text", "\n"), F.split(F.replace("text", F.lit("\n"), F.lit(" ")), r"(?<=[.!?])\s+"))
    wordings = F.array_distinct(F.transform(parts, lambda part: F.trim(F.regexp_replace(F.lower(part), r"[^\p{L}\p{N}]+", " "))))
    words = passages.select("message_id", "thread_id", "sent", "level", F.explode(wordings).alias("words")).where("words <> ''")
    hashed = words.select("message_id", "thread_id", "sent", "level", F.length("words").alias("size"), F.sha2("words", 256).alias("wording"))
    source = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    earlier = Window.partitionBy("thread_id", "wording").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    linked = hashed.withColumn("source", F.max(source).over(earlier)).where("level > 0 and source is not null")
    quoted = linked.groupBy("message_id", "level", "source").agg(F.sum("size").alias("size"))
    return quoted.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "size", F.col("source.sent").alias("sent"), F.col("source.message_id").alias("id")))["id"].alias("parent_id")
    )


def reply_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (message_id, thread_id, sent, role, text) in reply order, without quotes.

    Returns (conversation_id, position, message_id, parent_id, role, text). Messages linked by
    quotes form a conversation, named by its smallest message_id, in which each message stands
    after the one it answers. ``text`` is what the message says itself, as written (see
    ``own_text``); "" if that is nothing or was null. A message that quotes nothing known, and is quoted by none, stands alone. Repeated rows
    count once; rows without message_id or ``sent`` are left out, as they have no place in an
    order. Other columns are ignored.
    """
    known = messages.select(
        F.col("message_id").cast("bigint").alias("message_id"), "thread_id", F.col("sent").cast("bigint").alias("sent"), "role",
        F.coalesce("text", F.lit("")).alias("text"),
    ).where("message_id is not null and sent is not null")
    known = known.groupBy("message_id").agg(F.min(F.struct("thread_id", "sent", "role", "text")).alias("m")).select("message_id", "m.*")
    passages = materialize(message_passages(known))
    parents = materialize(quoted_originals(passages))
    groups = connected_components(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    rows = (
        known.withColumn("text", own_text(F.col("text"))).join(parents, "message_id", "left")
        .join(groups.select(F.col("node").alias("message_id"), "root"), "message_id", "left")
        .withColumn("conversation_id", F.coalesce("root", "message_id"))
    )
    place = F.row_number().over(Window.partitionBy("conversation_id").orderBy("sent", "message_id"))
    return rows.select(
        "conversation_id", place.alias("position"), "message_id", "parent_id", "role", "text"
    )
