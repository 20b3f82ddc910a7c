"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_distance`` bits of each other are found by
meeting in the middle: if two values differ in at most r bits, some value
lies within half of r of both. Every fingerprint therefore emits all its
variants within half the radius, the variants are shuffled, and the
fingerprints that meet on one are checked against each other.

The ball of a whole 64-bit fingerprint at distance 4 has 2,081 variants.
Cutting the fingerprint into two halves first gives the same links for 66:
of 4 differing bits at most 2 fall into one of the halves, so variants of
each half within 1 bit meet. ``pieces=1`` uses whole fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.common import stage
from segmint.llm.components import connected_components

#: Variants shared by more distinct fingerprints than this are linked through whole-fingerprint balls.
CROWDED = 400


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half of the shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    hashes = [xxhash.xxh64_intdigest(joined[s:e], 42)
              for s, e in zip(starts[:len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist(), strict=True)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at:at + (1 << 16)], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long; null and blank texts give 0."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _masks(bits: int, radius: int) -> list[int]:
    found = [sum(1 << i for i in at) for r in range(radius + 1) for at in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def _variants(value: Column, bits: int, radius: int) -> Column:
    masks = ",".join(f"{m}L" if m != -(1 << 63) else "shiftleft(1L, 63)" for m in _masks(bits, radius))
    return F.transform(F.expr(f"array({masks})"), lambda m: value.bitwiseXOR(m))


def _meeting_value(a: Column, b: Column, radius: int) -> Column:
    """The one value within ``radius`` of both at which a pair counts, so that it isn't reported per shared variant."""
    rest = a.bitwiseXOR(b)
    apart, value = F.bit_count(rest), a
    for step in range(radius):
        lowest = rest.bitwiseAND(F.bitwise_not(rest) + F.lit(1))
        value = F.when(apart > radius + step, value.bitwiseXOR(lowest)).otherwise(value)
        rest = rest.bitwiseXOR(lowest)
    return value


def near_fingerprints(prints: DataFrame, max_distance: int, pieces: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``prints.fingerprint`` within ``max_distance`` bits.

    The links give the same connected groups as all close pairs do. Values
    that meet on a variant are compared pair by pair, unless more than
    ``crowded`` meet there: those emit the variants of their whole
    fingerprints, where all that meet are close without a check, and each
    is linked to the smallest. So a large group costs no pairs.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: both ends of a link emit half of it")
    width = 64 // pieces
    radius = -(-(max_distance // pieces) // 2)
    low = F.lit((1 << width) - 1 if pieces > 1 else -1).cast("long")

    def part(value: Column, i: int) -> Column:
        return F.shiftrightunsigned(value, width * i).bitwiseAND(low)

    def emitted(i: int) -> Column:
        return F.transform(_variants(part(F.col("fingerprint"), i), width, radius), lambda v: F.struct(F.lit(i).alias("piece"), v.alias("value")))

    met = (prints.select("fingerprint", F.explode(F.concat(*map(emitted, range(pieces)))).alias("v")).select("fingerprint", "v.piece", "v.value")
           .withColumn("sharing", F.count("*").over(Window.partitionBy("piece", "value"))).where("sharing > 1"))
    met = stage(met, "variants")
    few = met.where(F.col("sharing") <= crowded).select("fingerprint", "piece", "value")
    a, b = F.col("l.fingerprint"), F.col("r.fingerprint")
    own = reduce(lambda rest, i: F.when(F.col("l.piece") == i, _meeting_value(part(a, i), part(b, i), radius)).otherwise(rest),
                 range(pieces), F.lit(None).cast("long"))
    pairs = (few.alias("l").join(few.alias("r"), (F.col("l.piece") == F.col("r.piece")) & (F.col("l.value") == F.col("r.value"))
                                 & (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance) & (F.col("l.value") == own))
             .select(a.alias("a"), b.alias("b")))
    many = met.where(F.col("sharing") > crowded).select("fingerprint").distinct()
    if many.isEmpty():
        return pairs
    balls = many.select("fingerprint", F.explode(_variants(F.col("fingerprint"), 64, max_distance // 2)).alias("value"))
    stars = balls.select(F.min("fingerprint").over(Window.partitionBy("value")).alias("a"), F.col("fingerprint").alias("b"))
    return pairs.unionByName(stars.where("a <> b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          id_col: str = "doc_id", text_col: str = "text", pieces: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_distance`` differing bits.

    Returns ``<id_col>, fingerprint (long), component_id``, one row per input
    row; ``component_id`` is the smallest id reachable over links, the own id
    for a document without any. Null and blank texts have fingerprint 0 and
    are linked like any other. A null id gets a row but never names a group.
    """
    prints = stage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    first = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    links = near_fingerprints(first.where("first_id is not null"), max_distance, pieces, crowded)
    ends = (links.join(first.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("x")), "a")
            .join(first.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("y")), "b").select("x", "y"))
    groups = connected_components(ends).withColumnRenamed("node", "first_id")
    named = stage(first.join(groups, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")), "groups")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, columns unchanged.

    Rows that repeat an id count as one document. Rows without an id can't
    be told apart by it and stay.
    """
    kept = near_duplicate_groups(docs, **settings).where("doc_id = component_id").select("doc_id").distinct()
    once = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(docs.where("doc_id is null")).select(*docs.columns)
