"""Multi-party chat formatting, in DataFrame operations only.

A conversation becomes one training dialogue per participant.  In it that speaker's messages are
the assistant's and are trained on; everyone else is a user with a name.  Roles listed in
``FIXED_ROLES`` keep their role in every rendering and are no participants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.llm.scratch import cut_lineage

FIXED_ROLES = ("system",)
UNNAMED = "unknown"
# Turns in one row.  Longer conversations continue in further parts.
PART_TURNS = 64
# Messages in one row.  Where those turns hold more, the part continues in further pieces.
PIECE_MESSAGES = 256
# Characters of names that would be read as the template's own, and what is written for them.
ESCAPED = {"%": "%25", " ": "%20", "\t": "%09", "\n": "%0A", "\v": "%0B", "\f": "%0C", "\r": "%0D", "<": "%3C", "|": "%7C", ">": "%3E"}


def _plain(text: str) -> Column:
    """Text that can't be mistaken for the template's marks; null counts as empty."""
    return F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |"))


def _name(role: str) -> Column:
    """The speaker's name without characters that the template uses; different names stay different."""
    name = F.coalesce(F.nullif(F.trim(role), F.lit("")), F.lit(UNNAMED))
    for character, code in ESCAPED.items():
        name = F.replace(name, F.lit(character), F.lit(code))
    return name


def _pieces(messages: DataFrame, limit: int) -> DataFrame:
    """Add ``piece``, which keeps the messages of a part in order and below ``limit`` in one row.

    Only parts with more messages are sorted for it, over as many tasks as their size asks for.
    """
    keys, order = ["conv_id", "part"], ["conv_id", "part", "turn", "name", "body"]
    large = messages.groupBy(*keys).count().where(F.col("count") > limit).select(*keys)
    rest = messages.join(large, keys, "left_anti").withColumn("piece", F.lit(0).cast("long"))
    sorted_rows = cut_lineage(messages.join(large, keys, "left_semi").repartitionByRange(*order).sortWithinPartitions(*order)
                              .withColumn("piece", F.floor(F.monotonically_increasing_id() / limit)))
    return rest.unionByName(sorted_rows.select(*rest.columns))


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS, piece_messages: int = PIECE_MESSAGES) -> DataFrame:
    """Render each conversation once for each participant.

    Takes ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are ignored.
    Returns ``conv_id``, ``speaker``, ``part``, ``piece``, ``segments`` and ``mask``.  The joined segments
    are the dialogue; a segment counts for the loss where ``mask`` is true.  Each message gives a
    heading, which is never trained on, and its text with the end mark.

    Messages are in order of turn, then speaker, then text.  Repeated rows count once.  A null
    speaker is called ``unknown``, null text is empty, a null turn comes first, and rows without
    ``conv_id`` belong to no conversation.  A conversation with fixed roles only has no
    participant and so no rendering.
    """
    speaker = _name("role")
    messages = (conversations.where("conv_id IS NOT NULL")
                .select("conv_id", F.col("turn"), speaker.alias("name"), _plain("text").alias("body")).distinct())
    parts = (_pieces(messages.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0))), piece_messages)
             .groupBy("conv_id", "part", "piece").agg(F.sort_array(F.collect_list(F.struct("turn", "name", "body"))).alias("messages")))
    speakers = (conversations.select("conv_id", speaker.alias("speaker"))
                .where(~F.col("speaker").isin(*FIXED_ROLES)).distinct())

    def heading(message: Column) -> Column:
        role = (F.when(message["name"].isin(*FIXED_ROLES), message["name"])
                .when(message["name"] == F.col("speaker"), F.lit("assistant"))
                .otherwise(F.concat(F.lit("user name="), message["name"])))
        return F.concat(F.lit("<|start|>"), role, F.lit("\n"))

    segments = F.flatten(F.transform("messages", lambda m: F.array(heading(m), F.concat(m["body"], F.lit("<|end|>\n")))))
    mask = F.flatten(F.transform("messages", lambda m: F.array(F.lit(False), m["name"] == F.col("speaker"))))
    return parts.join(speakers, "conv_id").select("conv_id", "speaker", "part", "piece", segments.alias("segments"), mask.alias("mask"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{root}/conversations.parquet"))
