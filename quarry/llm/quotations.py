"""Conversations rebuilt from messages that quote each other.

Lines that begin with ">" are quotations, nested as deep as they have such
marks. Each quoted passage is normalised and hashed, and linked to the latest
earlier message that has the passage as its own words. The source of a
message's outermost quotation is the message it answers. Answers form trees,
whose messages are returned without their quotations.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

MARKS = r"^(?:[ \t]?>)+"
# A passage with very many copies is searched for its source day by day.
PERIOD = "day"


def level_text(level: Column) -> Column:
    """The lines of a message at one quote level without their marks, over a column
    ``lines``. Lines at other levels leave an empty line."""
    marks = lambda line: F.length(F.translate(F.regexp_extract(line, MARKS, 0), " \t", ""))
    bare = lambda line: F.regexp_replace(line, MARKS + "[ \t]?", "")
    return F.array_join(F.transform("lines", lambda line: F.when(marks(line) == level, bare(line)).otherwise("")), "\n")


def passages(text: Column) -> Column:
    """The passages of a text, parted by empty lines, in lower case with single spaces."""
    plain = F.transform(F.split(text, r"\n[ \t]*\n"), lambda p: F.trim(F.regexp_replace(F.lower(p), r"\s+", " ")))
    return F.array_distinct(F.filter(plain, lambda p: p != ""))


def quotation_sources(messages: DataFrame) -> DataFrame:
    """For each quoted passage with a source: message_id, level, size and source_id.

    The source is the latest message sent before that has the passage as its own
    words. Passages are dealt out by hash and day; what earlier days have is
    carried over as one row a day, so a passage that a third of all messages
    share is not searched in one task.
    """
    levels = F.array_max(F.transform("lines", lambda line: F.length(F.translate(F.regexp_extract(line, MARKS, 0), " \t", ""))))
    parts = messages.select("message_id", "sent", "lines", F.explode(F.sequence(F.lit(0), levels)).alias("level"))
    parts = parts.select("message_id", "sent", "level", F.explode(passages(level_text(F.col("level")))).alias("passage"))
    parts = parts.select("message_id", "sent", "level", F.length("passage").alias("size"), F.md5("passage").alias("passage"),
                         F.date_trunc(PERIOD, "sent").alias("period"))
    own = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    # A message's own words come after its quotations, so it is no source of itself.
    earlier = (Window.partitionBy("passage", "period").orderBy("sent", "message_id", F.desc("level"))
               .rowsBetween(Window.unboundedPreceding, -1))
    days = parts.groupBy("passage", "period").agg(F.max(own).alias("latest"))
    before = Window.partitionBy("passage").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("passage", "period", F.max("latest").over(before).alias("carried")).where("carried is not null")
    found = parts.withColumn("latest", F.max(own).over(earlier)).where("level > 0")
    found = found.join(days, ["passage", "period"], "left")
    source = F.coalesce("latest", "carried")
    return found.select("message_id", "level", "size", source["message_id"].alias("source_id")).where(
        "source_id is not null and source_id <> message_id")


def build_conversations(messages: DataFrame) -> DataFrame:
    """All messages in the conversations that their quotations show.

    Takes message_id (unique), sent (timestamp), role and text. Returns
    conversation_id (the id of its first message), depth (answers between the two),
    sent, message_id, answers (the message answered, null for a first message),
    role and text without quotations; in order of conversation, depth and time
    they read as the talk went. Of several sources the outermost quotation
    counts, then the longest passage, then the smaller id. A null text is empty,
    a null time is the earliest, and a message whose quotations have no source
    begins a conversation.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    messages = messages.select("message_id", F.coalesce("sent", F.timestamp_seconds(F.lit(0))).alias("sent"), "role",
                               F.split(F.coalesce("text", F.lit("")), r"\r?\n").alias("lines"))
    answered = quotation_sources(messages).groupBy("message_id").agg(
        F.min(F.struct("level", -F.col("size"), "source_id"))["source_id"].alias("answers"))
    own = F.trim(F.regexp_replace(level_text(F.lit(0)), r"\n[ \t]*\n(?:[ \t]*\n)+", "\n\n"))
    told = messages.join(answered, "message_id", "left").select(
        "message_id", "sent", "role", "answers", F.regexp_replace(own, r"^\s+|\s+$", "").alias("text")).checkpoint()

    # Each message points to one before it; pointers double their reach in each step.
    # Only messages that don't yet point to a first message take part in a step.
    reach = told.select("message_id", F.coalesce("answers", "message_id").alias("first"),
                        F.col("answers").isNotNull().cast("int").alias("depth")).checkpoint()
    while True:
        further = reach.where("depth > 0").select(F.col("message_id").alias("first"), F.col("first").alias("further"),
                                                  F.col("depth").alias("more"))
        moved = reach.join(further, "first").select("message_id", F.col("further").alias("first"),
                                                    (F.col("depth") + F.col("more")).alias("depth")).checkpoint()
        if not moved.limit(1).count():
            break
        farthest = reach.union(moved).groupBy("message_id").agg(F.max(F.struct("depth", "first")).alias("far"))
        reach = farthest.select("message_id", "far.first", "far.depth").checkpoint()
    return told.join(reach, "message_id").select(F.col("first").alias("conversation_id"), "depth", "sent", "message_id",
                                                 "answers", "role", "text")
