"""Lines that many documents repeat, such as licence lines, menus and signatures.

Line hashes are range-partitioned and sorted by document and position within
each hash, so that a line's first occurrence in every document is found while
streaming over the rows, and a very common line is spread over as many
partitions as it needs. The result is a keep bitmap for each document, held
as runs of kept lines, not its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.common import once, stage

#: White space that doesn't count at the ends of a line.
BLANKS = " \t\n\v\f\r"
#: A line with more than one in this many of all lines is joined by broadcast; there can't be more such lines than this.
HEAVY = 10_000


def lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that can be dropped: its document, position and a 128-bit hash of its key."""
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.size(lines(F.col("text"))).alias("n_lines"), F.posexplode(lines(lower)).alias("at", "line"))
    key = F.trim("line", F.lit(BLANKS))
    return rows.where(F.length(key) >= min_chars).select("doc_id", "copy", "n_lines", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def _common_lines(found: DataFrame, min_docs: int) -> DataFrame:
    """Hashes ``h1, h2`` of the lines in at least ``min_docs`` documents, and the number of their ``copies``."""
    in_order = Window.partitionBy("h1", "h2", "doc_id", "copy").orderBy("at")
    streamed = found.repartitionByRange("h1", "h2", "doc_id", "copy").select("h1", "h2", (F.row_number().over(in_order) == 1).alias("first"))
    return streamed.groupBy("h1", "h2").agg(F.count_if("first").alias("docs"), F.count("*").alias("copies")).where(F.col("docs") >= min_docs).drop("docs")


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Which lines stay in the documents that lose any.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased. Keys of at least ``min_chars`` characters in at least
    ``min_docs`` of the documents ``doc_id, text`` lose all their lines.
    Returns ``doc_id, copy`` (a hash of the text), ``n_lines``, ``n_dropped``
    and ``keep``: the bitmap of kept lines as runs ``first, length``.
    Documents that keep every line have no row. Repeated rows are one
    document; rows that share an id but no text are different ones.
    """
    found = stage(_occurrences(docs, min_chars), "lines")
    common = stage(_common_lines(found, min_docs), "common-lines")
    heavy = common.where(F.col("copies") * HEAVY > found.count()).select("h1", "h2")
    light = common.join(F.broadcast(heavy), ["h1", "h2"], "left_anti").select("h1", "h2")
    dropped = found.join(F.broadcast(heavy), ["h1", "h2"], "left_semi").unionByName(
        found.join(F.broadcast(heavy), ["h1", "h2"], "left_anti").join(light, ["h1", "h2"], "left_semi"))
    of_doc = dropped.groupBy("doc_id", "copy", "n_lines").agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    ends = F.array_append("dropped", F.col("n_lines"))
    runs = F.transform(ends, lambda end, i: F.struct((F.coalesce(F.get("dropped", i - 1), F.lit(-1)) + 1).alias("first"), end.alias("end")))
    kept = F.transform(F.filter(runs, lambda r: r["end"] > r["first"]), lambda r: F.struct(r["first"].alias("first"), (r["end"] - r["first"]).alias("length")))
    return of_doc.select("doc_id", "copy", "n_lines", F.size("dropped").alias("n_dropped"), kept.alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """A text's kept lines, joined by line breaks; the whole text if ``keep`` is null."""
    of = once(lines(text), lambda every: F.flatten(F.transform(keep, lambda r: F.slice(every, r["first"] + 1, r["length"]))))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(of, "\n"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Documents without the lines that many of them share: ``doc_id, text, n_lines, n_dropped``, one row per row.

    See ``keep_bitmaps`` for what is dropped. A null text becomes an empty one.
    """
    kept = stage(keep_bitmaps(docs, min_docs, min_chars).drop("n_lines"), "keep-bitmaps").withColumnsRenamed({"doc_id": "_id", "copy": "_copy"})
    rows = docs.select("doc_id", "text").withColumn("copy", F.xxhash64("text"))
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left").select(
        "doc_id", kept_text(F.col("text"), F.col("keep")).alias("text"), F.size(lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
