"""Mixing of sources to target weights, in DataFrame operations only.

The words of each source stand in one long row that is cut into blocks of fixed length.  The
mixture is a list of slots, dealt to output shards, and each slot takes one block:

* how many slots a shard gives to each source is a multinomial draw on condition that every
  source ends at its target (a pseudorandom permutation deals all slots to the shards);
* a source's slots go through a pseudorandom permutation of its block indices, and through
  another one for the second pass if the target exceeds the source;
* slots and documents meet in a join on the block index.

Both permutations are computed from the index alone ("swap or not"), so nothing is sorted, and
reruns give the same mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamflow.llm.scratch import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
# Documents that one task places.
TASK_ROWS = 20_000
# Slots that one task draws, and those of a single run of a source.
TASK_SLOTS, RUN_SLOTS = 100_000, 10_000
ROUNDS = 24
# Column that tells apart the rows that a mixture takes from one document.
PASSAGE = "passage"


def word_count(text: str = "text") -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of ``0 .. size - 1``.

    Each round pairs the indices off and swaps a pair or leaves it, as a hash decides.
    """
    def swap_or_not(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        return F.when(F.xxhash64(turn, *key, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap_or_not)


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to rows of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share ``share`` of all
    words.  None gets more than ``MOST_PASSES`` times its size: what is over is shared again
    among the others.  The result is ``min(cap, level * weight)``, with the level at which the
    targets add up.  Sources that are full before it come first when sorted by cap / weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)

    def earlier(name: str) -> Column:
        return F.coalesce(F.sum(name).over(before), F.lit(0))

    ranked = (sources.withColumn("source_no", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
              .withColumn("cap", MOST_PASSES * F.col("source_size"))
              .withColumn("wanted", share * F.sum("source_size").over(everything)))
    level = (F.col("wanted") - earlier("cap")) / (F.sum("weight").over(everything) - earlier("weight"))
    full = ranked.withColumn("full", F.col("cap") <= level * F.col("weight"))
    rest = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap").cast("double")).otherwise(rest * F.col("weight") / open_weight)
    return full.withColumn("target", target).drop("cap", "wanted", "full")


class Mixture:
    """The mixture of ``documents`` (``doc_id``, ``text``, ``source``).

    Null text is an empty document, which no slot takes.  Null is a source of its own.  Rows that
    repeat a ``doc_id`` are separate documents.  Empty tables give empty results.
    """

    def __init__(self, documents: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                 block_words: int = BLOCK_WORDS, seed: int = 0):
        self.block_words, self.seed = block_words, F.lit(seed)
        sizes = cut_lineage(documents.select("doc_id", "source", word_count().alias("size")))
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        blocks = F.ceil(F.col("source_size") / block_words)
        self.sources = cut_lineage(
            source_targets(totals, weights, share).withColumn("blocks", blocks)
            .withColumn("slots", F.coalesce(F.round(F.col("target") / F.col("source_size") * blocks), F.lit(0)).cast("long")))
        self.documents = self._placed(sizes)

    def _placed(self, sizes: DataFrame) -> DataFrame:
        """Documents with ``place``, the words of their source before them.

        Running sums over random parts of a source and over the parts' totals keep any source's
        documents out of a single task.
        """
        parts = max(1, -(-sizes.count() // TASK_ROWS))
        named = sizes.join(self.sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        dealt = cut_lineage(named.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))))
        within = Window.partitionBy("source_no", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
        across = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        starts = (dealt.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
                  .select("source_no", "part", F.coalesce(F.sum("words").over(across), F.lit(0)).alias("part_start")))
        place = F.coalesce(F.sum("size").over(within), F.lit(0))
        return (dealt.withColumn("place", place).join(starts, ["source_no", "part"])
                .withColumn("place", F.col("place") + F.col("part_start")).drop("part", "part_start"))

    def slots(self) -> DataFrame:
        """``shard, slot, source_no, pass, block``: the block that each slot of the mixture takes."""
        before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
        tasks = max(1, -(-(self.sources.agg(F.sum("slots")).first()[0] or 0) // TASK_SLOTS))
        runs = (self.sources.where("slots > 0")
                .select("source_no", "blocks", "slots", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("first"),
                        F.sum("slots").over(Window.partitionBy()).alias("all_slots"))
                .withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / RUN_SLOTS))))
                .repartition(tasks, "source_no", "run"))
        last = F.least((F.col("run") + 1) * RUN_SLOTS, F.col("slots")) - 1
        drawn = runs.withColumn("draw", F.explode(F.sequence(F.col("run") * RUN_SLOTS, last)))
        place = permuted(F.col("first") + F.col("draw"), F.col("all_slots"), self.seed)
        turn = F.floor(F.col("draw") / F.col("blocks"))
        return drawn.select(
            F.floor(place / SHARD_SLOTS).alias("shard"), (place % SHARD_SLOTS).alias("slot"), "source_no", turn.alias("pass"),
            permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), self.seed, F.col("source_no"), turn).alias("block"))

    def document_blocks(self) -> DataFrame:
        """Each document's part in each block: ``start`` (its words before it) and ``words``."""
        block, size = F.col("block") * self.block_words, F.col("place") + F.col("size")
        start = F.greatest(block, F.col("place"))
        reached = F.sequence(F.floor(F.col("place") / self.block_words), F.floor((size - 1) / self.block_words))
        return (self.documents.where("size > 0").withColumn("block", F.explode(reached))
                .select("doc_id", "source_no", "place", "block", (start - F.col("place")).alias("start"),
                        (F.least(block + self.block_words, size) - start).alias("words")))

    def contents(self) -> DataFrame:
        """The mixture itself: for each slot, the runs of words it takes from documents."""
        # The few rows that the slots grow from look small enough to broadcast; the slots are not.
        return self.slots().hint("merge").join(self.document_blocks(), ["source_no", "block"])

    def passages(self) -> DataFrame:
        """``doc_id, pass, start, words``: the contents, with blocks that follow each other in a document joined."""
        before = Window.partitionBy("doc_id", "pass").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        # The words left out so far; they stay the same until the next gap.
        left_out = F.col("start") - F.coalesce(F.sum("words").over(before), F.lit(0))
        return (self.contents().withColumn("left_out", left_out).groupBy("doc_id", "pass", "left_out")
                .agg(F.min("start").alias("start"), F.sum("words").alias("words")).drop("left_out"))

    def taken(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken`` for every document."""
        taken = self.contents().groupBy("source_no", "place").agg(F.sum("words").alias("taken"))
        # Empty documents share their place with the next one and take nothing.
        return (self.documents.join(taken, ["source_no", "place"], "left")
                .select("doc_id", "size", "source_size", "target",
                        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixture as documents: each row is a passage that stands in a document as it is.

    Where a pass leaves words of a document out, the passages before and after the gap are rows of
    Where a pass leaves words of a document out, the passages before and after the gap are rows of
    their own, so no row joins words that were apart.  A document therefore occurs once for each
    passage and pass; ``passage`` numbers them.  Passages start and end at blocks, not at sentences.
    All other columns of ``documents`` stay; ``n_chars``, if there, is counted anew.  ``doc_id``
    must be unique.
    """
    places = F.sort_array(F.collect_list(F.struct("pass", "start", "words")))
    passages = Mixture(documents).passages().groupBy(F.col("doc_id").alias("id")).agg(places.alias("places"))

    def cut(pieces: Column) -> Column:
        return F.transform("places", lambda p: F.when(p["words"] == F.size(pieces), F.col("document.text")).otherwise(
            F.array_join(F.slice(pieces, (p["start"] + 1).cast("int"), p["words"].cast("int")), "")))

    # The array of one makes the text be split once, not for each passage.
    pieces = F.array(F.regexp_extract_all("document.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    mixed = (rows.join(passages, F.col("document.doc_id") == F.col("id"))
             .select("document", F.posexplode(F.flatten(F.transform(pieces, cut))).alias("number", "content")))
    new = {"text": F.col("content"), "n_chars": F.length("content"), PASSAGE: F.col("number")}
    columns = [*documents.columns, *([] if PASSAGE in documents.columns else [PASSAGE])]
    kinds = {field.name: field.dataType for field in documents.schema} | {PASSAGE: T.LongType()}
    return mixed.select(*[(new[c].cast(kinds[c]) if c in new else F.col(f"document.`{c}`")).alias(c) for c in columns])


def mixture_by_document(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes from each document."""
    return Mixture(spark.read.parquet(f"{root}/documents.parquet")).taken()
