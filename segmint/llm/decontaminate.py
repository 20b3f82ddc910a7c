"""Benchmark passages in documents, found by winnowed fingerprints.

Word sequences are hashed in runs of ``GRAM`` words, and of every ``WINDOW``
neighbouring hashes the smallest is kept. Two texts that share
``GRAM + WINDOW - 1`` words in a row share a kept hash, so joining kept
hashes finds every document with a whole benchmark window. Those hits are
then extended to the exact words they cover.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import once, stage

#: Words of a hashed run.
GRAM = 5
#: Hashes out of which one is kept; with GRAM it guarantees spans of ten words.
WINDOW = 6
#: Consecutive benchmark words that count as contamination.
SPAN = GRAM + WINDOW - 1
#: Benchmark hashes that may be broadcast (8 bytes each).
MAX_BROADCAST = 500_000


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of digits, letters a-z and characters beyond ASCII. Null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(r"([0-9a-z\x{80}-\x{10FFFF}]+)"))


def _prints(text_words: Column, every_word: bool) -> Column:
    """The winnowed hashes of a text's words, and with ``every_word`` also the hash of each word."""
    def kept(hashes: Column) -> Column:
        grams = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, GRAM)]))
        grams = F.slice(grams, 1, F.greatest(F.size(hashes) - (GRAM - 1), F.lit(1)))
        found = once(grams, lambda g: F.array_distinct(F.slice(
            F.transform(g, lambda h, i: F.least(h, *[F.get(g, i + j) for j in range(1, WINDOW)])), 1, F.greatest(F.size(g) - (WINDOW - 1), F.lit(1)))))
        return F.concat(found, F.array_distinct(hashes)) if every_word else found

    return once(F.transform(text_words, lambda w: F.xxhash64(w)), kept)


def _spans(text_words: Column, lengths: list[int]) -> Column:
    """Every run of each length: structs of ``start, length`` and the run's text ``span``."""
    def runs(all_words: Column, n: int) -> Column:
        starts = F.when(F.size(all_words) >= n, F.sequence(F.lit(0), F.size(all_words) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(n).alias("length"), F.array_join(F.slice(all_words, i + 1, n), " ").alias("span")))

    return once(text_words, lambda w: F.concat(*[runs(w, n) for n in lengths]))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words in every document.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. A
    benchmark window is ``SPAN`` consecutive words of an item, or the whole
    item if it is shorter. Returns one row per row of ``docs``: ``doc_id,
    n_words, n_hit`` (words inside an occurrence of a window), ``n_items``
    and ``items`` (sorted distinct ids, as strings, of the items with one).
    Null and empty texts have no words and hit nothing; items without words
    or id match nothing; repeated items count once.
    """
    items = stage(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
                  .where((F.size("words") > 0) & F.col("item_id").isNotNull()).distinct(), "items")
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(SPAN))).distinct().collect())
    docs = docs.select("doc_id", "text")
    counted = docs.select("doc_id", _row_key().alias("_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    if not lengths:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"),
                              F.array().cast("array<string>").alias("items"))

    short = lengths[0] < SPAN
    whole = items.where(F.size("words") >= SPAN).select(F.explode(_prints(F.col("words"), False)).alias("print"))
    longest_word = F.array_max(F.transform("words", lambda w: F.struct(F.length(w), w.alias("word"))))["word"]
    brief = items.where(F.size("words") < SPAN).select(F.xxhash64(longest_word).alias("print"))
    wanted = stage(whole.unionByName(brief).distinct(), "item-prints")
    wanted = F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST else wanted
    prints = docs.select(_row_key().alias("_key"), F.explode(_prints(words(F.col("text")), short)).alias("print"))
    hit = stage(prints.join(wanted, "print", "left_semi")
                .select("_key").distinct(), "hit-documents")

    windows = (items.select("item_id", F.size("words").alias("n_words"), F.explode(_spans(F.col("words"), lengths)).alias("run"))
               .select("item_id", "n_words", "run.*").where(F.col("length") == F.least(F.lit(SPAN), F.col("n_words"))))
    windows = stage(windows.groupBy("span", "length").agg(F.collect_set("item_id").alias("items")), "item-windows")
    suspects = docs.withColumn("_key", _row_key()).join(hit, "_key", "left_semi").dropDuplicates(["_key"])
    found = stage(suspects.select("_key", F.explode(_spans(words(F.col("text")), lengths)).alias("run")).select("_key", "run.*")
                  .join(windows, ["span", "length"]).select("_key", "start", "length", "items"), "hits")
    reach = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("total")),
        lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                              (a["total"] + F.greatest(s["end"] - F.greatest(a["at"], s["start"]), F.lit(0))).alias("total")))["total"]
    covered = found.groupBy("_key").agg(reach.alias("n_hit"))
    named = (found.select("_key", F.explode("items").alias("item")).distinct()
             .groupBy("_key").agg(F.array_sort(F.collect_list("item")).alias("items")))
    report = stage(covered.join(named, "_key"), "report")
    return counted.join(report, "_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark window; columns unchanged. Rows without an id stay."""
    bad = contamination(docs, benchmark).where("n_hit > 0 and doc_id is not null").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)
