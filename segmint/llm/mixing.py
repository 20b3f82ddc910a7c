"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each filled by a block of equally many words of
one source. Slot k looks up the fractional part of k times the golden ratio
in the cumulated shares of the sources, which spreads every source evenly
over the whole mix. The n-th slot of a source takes the n-th block of its
shuffled documents and starts over when they are used up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.common import stage

#: Fractional part of the golden ratio.
GOLDEN = 0.6180339887498949
#: Slots ranked together, and shares of the hash range ordered together.
CHUNK = 1 << 16
BUCKET_BITS = 10


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"(\S+)")).cast("long")


@dataclass
class Mixture:
    """``documents``: a row per input row with its ``row, key, doc_id, source_no, size, start``.

    ``sources``: ``source, source_no, source_size, target`` and the plan of its slots.
    ``pieces``: what the mix takes, in order of ``slot, start``: ``row, key,
    first_word`` (from 0) and ``n_words`` of a document.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words wanted of each source, from ``source, size`` rows.

    Sources in code point order, null last, take ``weights`` in turn and
    share as many words as there are. No target exceeds ``max_repeats``
    times its source's size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1).cast("double"))
            .withColumn("cap", F.col("source_size") * max_repeats))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    # If all sources with a lower cap per weight are full, the rest share this much per unit of weight; the right level is the highest.
    level = (F.sum("source_size").over(total) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(total))
            .select("source", "source_no", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _numbered(rows: DataFrame, group: str, order: str, chunk: Column) -> DataFrame:
    """Add ``nth``, the position from 0 in ``order`` within ``group``, chunk by chunk so that a large group uses many tasks."""
    rows = rows.withColumn("_chunk", chunk)
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "_chunk").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(order)) - 1
    return rows.withColumn("_place", place).join(offsets, [group, "_chunk"]).withColumn("nth", F.col("_before") + F.col("_place")).drop("_chunk", "_n", "_before", "_place")


def _schedule(sources: DataFrame) -> DataFrame:
    """``slot, source_no, nth``: every source gets exactly its ``slots`` slots, spread by golden-ratio points."""
    plan = sources.select("source_no", "slots", F.sum("slots").over(Window.orderBy("source_no")).alias("upto")).orderBy("source_no").collect()
    n = plan[-1].upto if plan else 0
    point = F.col("slot") * F.lit(GOLDEN)
    at = (point - F.floor(point)) * n
    owner = F.size(F.filter(F.array(*[F.lit(float(r.upto)) for r in plan]), lambda b: b <= at)) if plan else F.lit(0)
    slots = sources.sparkSession.range(n).select(F.col("id").alias("slot")).withColumn("source_no", owner)
    ranked = stage(_numbered(slots, "source_no", "slot", F.floor(F.col("slot") / CHUNK)).join(F.broadcast(sources.select("source_no", "slots")), "source_no", "left"), "slots")
    # A source's share of the points differs from its slots by a few; spare slots go where some are missing.
    spare = ranked.where("slots is null or nth >= slots").select("slot", F.row_number().over(Window.orderBy("slot")).alias("_i"))
    given = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    missing = (sources.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
               .select("source_no", F.explode(F.sequence("given", F.col("slots") - 1)).alias("nth"))
               .withColumn("_i", F.row_number().over(Window.orderBy("nth", "source_no"))))
    return ranked.where("nth < slots").select("slot", "source_no", "nth").unionByName(spare.join(missing, "_i").select("slot", "source_no", "nth"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, block_words: int = 4096, seed: int = 17) -> Mixture:
    """Mix documents (``doc_id, text, source``) so that each source contributes its target.

    Empty and null texts have no words and contribute nothing; rows that
    repeat are separate documents. The same rows give the same mix. One row
    per source is read by the driver; everything else stays distributed.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    rows = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key"))
                 .withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = targets(rows, weights, max_repeats)
    words = F.round("target").cast("long")
    full = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.greatest("source_size", F.lit(1)))).otherwise(0)
    sources = (sources.withColumn("words", words).withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("slots", full * F.col("blocks") + F.ceil((F.col("words") - full * F.col("source_size")) / block_words)))
    sources = stage(sources, "sources")

    numbered = rows.join(F.broadcast(sources.select(F.col("source").alias("_s"), "source_no")), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    numbered = numbered.withColumn("_order", order).withColumn("_bucket", F.shiftrightunsigned("_order", 64 - BUCKET_BITS))
    within = Window.partitionBy("source_no", "_bucket").orderBy("_order", "doc_id", "key", "row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_n"))
               .select("source_no", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    placed = stage(numbered.withColumn("_place", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["source_no", "_bucket"])
                   .select("row", "key", "doc_id", "source_no", "size", (F.col("_before") + F.col("_place")).alias("start")), "placed")

    end = F.col("start") + F.col("size")
    floor = lambda c: F.floor(c / block_words)
    cut = (placed.where("size > 0").withColumn("block", F.explode(F.sequence(floor(F.col("start")), floor(end - 1))))
           .withColumn("from", F.greatest("start", F.col("block") * block_words)).withColumn("to", F.least(end, (F.col("block") + 1) * block_words)))
    filled = (_schedule(sources).join(F.broadcast(sources.select("source_no", "blocks", "source_size", "words")), "source_no")
              .withColumn("block", F.col("nth") % F.col("blocks")).withColumn("_passed", F.floor(F.col("nth") / F.col("blocks")) * F.col("source_size")))
    taken = F.least(F.col("to") - F.col("from"), F.col("words") - F.col("_passed") - F.col("from"))
    pieces = (filled.join(cut, ["source_no", "block"]).withColumn("n_words", taken).where("n_words > 0")
              .select("slot", "row", "key", "start", (F.col("from") - F.col("start")).alias("first_word"), "n_words"))
    return Mixture(placed, sources, pieces)


def words_taken(mixture: Mixture) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document; ``taken`` counts repeats."""
    taken = mixture.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return (mixture.documents.join(taken, "row", "left").join(F.broadcast(mixture.sources), "source_no")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the columns of ``docs`` and ``mix_slot``, a row for each piece of a document that the mix takes.

    ``text`` holds the piece's words with their white space. Sorting by
    ``mix_slot`` gives the order to train in. The slots of an earlier mix are replaced.
    """
    docs = docs.drop("mix_slot")
    mixture = mix(docs, **settings)
    whole = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).dropDuplicates(["key"])
    rows = mixture.pieces.join(mixture.documents.select("row", "size"), "row").join(whole, "key")
    split = F.split("doc.text", r"(?<=\S)(?=\s)")
    text = F.when(F.col("n_words") == F.col("size"), F.col("doc.text")).otherwise(F.array_join(F.slice(split, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), ""))
    return rows.select(*[text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns], F.col("slot").alias("mix_slot"))
