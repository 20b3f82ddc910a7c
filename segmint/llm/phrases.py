"""Phrases whose words occur together far more often than their parts do apart.

Frequent words get numbers by rank, the commonest first, so that the counts
of common pairs lie close together: pairs are split into square tiles of
numbers, crowded tiles are counted by direct address and the others by
sorting. Pairs that are frequent get ranks in turn, and neighbouring ranks
are counted again, which gives phrases of three words, then four. A phrase
can only be frequent if both phrases within it that are one word shorter are.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.common import stage
from segmint.operators.ordering import positions

#: Lower-cases A-Z and turns what ends a piece of text into full stops.
FOLD = bytes.maketrans(string.ascii_uppercase.encode() + b",;:!?\n\v\f\r", string.ascii_lowercase.encode() + b"." * 9)
STOP = b"."
#: Side of a tile of pairs, and how many tiles along each side can be counted by direct address.
SIDE, TILES = 1024, 16
#: Pairs, or different words, that a task holds at a time.
CHUNK = 2_000_000
#: Ranks sent to every task (12 bytes each). Rarer ones are joined.
HEAD = 1_000_000
MAX_RANK = 2 ** 32 - 1


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text in UTF-8, with a full stop between pieces."""
    return (text or b"").translate(FOLD).replace(STOP, b" . ").split()


def word_keys(lang: str, text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, 0 between pieces."""
    words = tokens(text)
    seed = xxhash.xxh64_intdigest(lang.encode())
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words)).view(np.int64)
    return np.where(keys == np.uint64(xxhash.xxh64_intdigest(STOP, seed)).astype(np.int64), 0, keys)


def pair_keys(lang: str, ranks: bytes) -> np.ndarray:
    """Both ranks of neighbours in one number, 0 if either is 0."""
    r = np.frombuffer(ranks, np.uint32).astype(np.int64)
    return np.where((r[:-1] > 0) & (r[1:] > 0), (r[:-1] << 32) | r[1:], 0)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``lang, word, key, n`` of the words in a partition; a null word has the number of all words."""
    counts: dict[str, Counter] = {}

    def table() -> pd.DataFrame:
        rows = []
        for lang, of in counts.items():
            of.pop(STOP, None)
            seed = xxhash.xxh64_intdigest(lang.encode())
            rows += [(lang, None, 0, of.total()), *((lang, w, np.uint64(xxhash.xxh64_intdigest(w, seed)).astype(np.int64), n) for w, n in of.items())]
        counts.clear()
        return pd.DataFrame(rows, columns=["lang", "word", "key", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            counts.setdefault(lang, Counter()).update(tokens(text))
        if sum(map(len, counts.values())) > CHUNK // 4:
            yield table()
    yield table()


def count_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs and their numbers: crowded tiles by direct address, the rest by sorting."""
    x, y = keys >> 32 & MAX_RANK, keys & MAX_RANK
    tile = np.minimum(x // SIDE, TILES) * (TILES + 1) + np.minimum(y // SIDE, TILES)
    held = np.bincount(tile, minlength=(TILES + 1) ** 2)
    held.reshape(TILES + 1, -1)[TILES] = held.reshape(TILES + 1, -1)[:, TILES] = 0
    dense = held > SIDE * SIDE // 8
    found = [np.unique(keys[~dense[tile]], return_counts=True)]
    for t in np.flatnonzero(dense):
        here = tile == t
        left, right = t // (TILES + 1) * SIDE, t % (TILES + 1) * SIDE
        counts = np.bincount((x[here] - left) * SIDE + y[here] - right, minlength=SIDE * SIDE)
        cells = np.flatnonzero(counts)
        found.append(((cells // SIDE + left) << 32 | (cells % SIDE + right), counts[cells]))
    return np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found])


def _count_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``key, n`` of the pairs of neighbouring ranks in a partition."""
    held: list[np.ndarray] = []
    size = 0

    def table() -> pd.DataFrame:
        keys, n = count_pairs(np.concatenate([*held, np.array([], np.int64)]))
        held.clear()
        return pd.DataFrame({"key": keys, "n": n})

    for batch in batches:
        for ranks in batch["data"]:
            keys = pair_keys("", ranks)
            held.append(keys[keys != 0])
            size += len(held[-1])
            if size > CHUNK:
                yield table()
                size = 0
    yield table()


def _ranked(frequent: DataFrame, label: str) -> DataFrame:
    """Number phrases by falling count."""
    ranked = stage(positions(frequent, [F.desc("n"), F.asc("key")], "rank"), label)
    if ranked.count() > MAX_RANK:
        raise ValueError("more frequent phrases than ranks; raise min_count")
    return ranked


def _renumber(rows: DataFrame, keys_of: Callable[[str, bytes], np.ndarray], ranked: DataFrame, head: int) -> DataFrame:
    """Turn the ``data`` of ``row, lang, data`` into the ranks of its keys, 0 for keys that have none.

    Tasks know the first ``head`` ranks. No other key can have more than one
    in ``head`` of all occurrences, so those are joined without hot keys.
    """
    known = ranked.where(F.col("rank") <= head).select("key", "rank").toArrow().sort_by("key")
    last = np.iinfo(np.int64).max
    table = rows.sparkSession.sparkContext.broadcast((np.append(known["key"].to_numpy(), last), np.append(known["rank"].to_numpy(), 0).astype(np.uint32)))

    def look_up(wanted: np.ndarray) -> np.ndarray:
        keys, ranks = table.value
        at = np.searchsorted(keys, wanted)
        return np.where((keys[at] == wanted) & (wanted != 0), ranks[at], 0).astype(np.uint32)

    @F.pandas_udf("binary")
    def renumbered(lang: pd.Series, data: pd.Series) -> pd.Series:
        found = [keys_of(*of) for of in zip(lang, data, strict=True)]
        ends = np.cumsum([len(f) for f in found])
        return pd.Series([r.tobytes() for r in np.split(look_up(np.concatenate(found)), ends[:-1])])

    result = rows.select("row", "lang", renumbered("lang", "data").alias("data"))
    rare = ranked.where(F.col("rank") > head).select("key", "rank")
    if rare.isEmpty():
        return stage(result, "ranks")

    def unknown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, lang, data in zip(batch["row"], batch["lang"], batch["data"], strict=True):
                wanted = keys_of(lang, data)
                at = np.flatnonzero((look_up(wanted) == 0) & (wanted != 0))
                yield pd.DataFrame({"row": row, "at": at, "key": wanted[at]})

    @F.pandas_udf("binary")
    def filled(data: pd.Series, at: pd.Series, rank: pd.Series) -> pd.Series:
        def fill(data: bytes, at: np.ndarray | None, rank: np.ndarray | None) -> bytes:
            if at is None:
                return data
            ranks = np.frombuffer(data, np.uint32).copy()
            ranks[at] = rank
            return ranks.tobytes()

        return pd.Series(list(map(fill, data, at, rank)))

    more = (rows.mapInPandas(unknown, "row long, at long, key long").join(rare, "key")
            .groupBy("row").agg(F.collect_list(F.struct("at", "rank")).alias("more")).select("row", "more.at", "more.rank"))
    return stage(result.join(more, "row", "left").select("row", "lang", filled("data", "at", "rank").alias("data")), "ranks")


def _scored(phrases: DataFrame, longer: DataFrame | None, words: int, absorb_percent: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases that no longer one absorbs."""
    if longer is not None:
        holders = longer.select(F.explode(F.array("left", "right")).alias("rank"), "n").groupBy("rank").agg(F.max("n").alias("held"))
        phrases = phrases.join(holders, "rank", "left").where(F.col("held").isNull() | (100 * F.col("held") < absorb_percent * F.col("n")))
    whole = lambda c: c.cast("decimal(20,0)")

    def cut(k: int):
        first, rest = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(words - k - 1))
        return F.struct(F.call_function("div", F.lit(2_000_000).cast("decimal(8,0)") * whole(F.col("n")), whole(first + rest)).alias("score"),
                        F.lit(k).alias("k"), first.alias("l"), rest.alias("r"))

    lowest = F.array_min(F.array(*[cut(k) for k in range(1, words)]))
    return phrases.withColumn("cut", lowest).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, max_words: int = 4, min_count: int = 30, absorb_percent: int = 80, top: int = 2000, head: int = HEAD) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language in ``lang, text`` rows.

    Texts are split into pieces at ``. , ; : ! ?`` and line breaks and those
    at blanks and tabs, with A-Z lower-cased. Phrases within pieces that
    occur ``min_count`` times are candidates. A candidate's score is two million
    times its count ``a`` over the sum of the counts ``l, r`` of its two parts, at the
    cut where that is lowest. A longer phrase absorbs those in it if it has
    ``absorb_percent`` of their count. Returns ``lang, rank, phrase, a, l, r, n, score``,
    ``n`` being the language's words. Rows without a language form the
    language ``und``; null and empty texts have no words; every row counts, repeated ones too.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    counted = stage(rows.mapInPandas(_count_words, "lang string, word binary, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
                    .where(F.col("word").isNull() | (F.col("n") >= min_count)), "words")
    words = _ranked(counted.where("word is not null"), "word-ranks")
    level = words.select("rank", "lang", F.col("word").cast("string").alias("phrase"), F.col("word").cast("string").alias("last"), "n",
                         F.array("n").alias("heads"), F.array("n").alias("tails"))
    ranks = _renumber(rows.select(F.monotonically_increasing_id().alias("row"), "lang", F.col("text").alias("data")), word_keys, words, head)
    levels = [level]
    for length in range(2, max_words + 1):
        frequent = (ranks.select("data").mapInPandas(_count_neighbours, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                    .where(F.col("n") >= min_count))
        ranked = _ranked(frequent, "phrase-ranks")
        first = levels[-1].select(F.col("rank").alias("left"), "lang", F.col("phrase").alias("start"), F.col("heads").alias("before"))
        last = levels[-1].select(F.col("rank").alias("right"), "last", F.col("tails").alias("after"))
        levels.append(stage(ranked.select("rank", "n", F.shiftrightunsigned("key", 32).alias("left"), F.col("key").bitwiseAND(F.lit(MAX_RANK)).alias("right"))
                            .join(first, "left").join(last, "right")
                            .select("rank", "left", "right", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n",
                                    F.array_append("before", F.col("n")).alias("heads"), F.array_append("after", F.col("n")).alias("tails")), "phrases"))
        if length < max_words:
            ranks = _renumber(ranks, pair_keys, ranked, head)

    found = [_scored(level, longer, i + 2, absorb_percent) for i, (level, longer) in enumerate(zip(levels[1:], [*levels[2:], None], strict=True))]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    totals = counted.where("word is null").select("lang", F.col("n"))
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
