"""Importance resampling: a sample of documents that resembles a target text collection.

Words and runs of words are counted in hashed buckets, once over all
documents and once over the target. A bucket's gain says how much commoner
its features are in the target. Each document gets the mean gain of its
features plus Gumbel noise, and the highest scores form a sample drawn
without replacement in proportion to the documents' importance.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stage
from segmint.operators.ordering import positions

#: Characters of words, once A-Z are lower-cased: digits, a-z and all beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def feature_buckets(text: Column, max_run: int, buckets: int) -> Column:
    """Bucket of every run of 1 to ``max_run`` words of a text, as ``words`` and an array of small integers in ``found``.

    A pre-tokeniser splits the text into words and their offsets; the offsets
    of a run's first and last word give its text.
    """
    small = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("words long, found binary")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        splitter = Split(Regex(WORD), "removed", invert=True)

        def runs(text: str) -> Iterator[str]:
            offsets = [at for _, at in splitter.pre_tokenize_str(text)]
            yield len(offsets)
            for more in range(max_run):
                spans = (text[first[0]:last[1]] for first, last in zip(offsets, offsets[more:], strict=False))
                yield from (BETWEEN.sub(" ", s) for s in spans) if more else spans

        for batch in texts:
            rows = []
            for text in batch:
                features = runs((text or "").translate(LOWER))
                words = next(features)
                rows.append((words, (np.array([zlib.crc32(f.encode()) for f in features], np.uint32) % buckets).astype(small).tobytes()))
            yield pd.DataFrame(rows, columns=["words", "found"])

    return of(text)


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket; tasks return one row per bucket at most."""
    small = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch["found"]), small), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    rows = features.select("found").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for r in rows:
        total[r["bucket"]] = r["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    s, t, size = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_run: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, preferring those like ``target``.

    ``docs`` has ``doc_id, text``, ``target`` has ``text``. Returns one row
    per document: ``doc_id, n_features, weight`` (mean gain of its features,
    rounded down; 0 without any), ``score`` (weight plus noise that the seed
    and the id determine) and ``rank`` in the sample, null for documents that
    weren't drawn. Ties go to the smaller id. Null texts have no words; a null
    id has the noise of the seed alone.
    """
    features = lambda df: df.withColumn("of", feature_buckets(F.col("text"), max_run, buckets)).select(*[c for c in df.columns if c != "text"], "of.*")
    found = stage(features(docs.select("doc_id", "text")), "features")
    gain = gains(histogram(found, buckets), histogram(features(target.select("text")), buckets))
    small = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("n_features long, weight long")
    def weigh(found: pd.Series) -> pd.DataFrame:
        each = [gain[np.frombuffer(f, small)] for f in found]
        return pd.DataFrame([(len(g), int(g.sum()) // max(len(g), 1)) for g in each], columns=["n_features", "weight"])

    u = (F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stage(found.withColumn("w", weigh("found")).select("doc_id", "words", "w.*").withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(u)))), "scores")
    enough = F.col("words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = positions(scored.where(enough), [F.desc("score"), F.asc("doc_id")], "rank")
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest).drop("words")
