"""Language identification by words first, then shorter and shorter character sequences.

A known word counts with its log frequency in each language. An unseen word
falls back to its longest character n-grams that are known, down to single
letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Name given to texts without any letter.
UNDETERMINED = "und"
#: Longest character sequence of the fallback, with the marks for a word's start and end.
LONGEST = 5
#: Training rows that each language may have, however many languages there are.
LEAST_ROWS = 25
#: Unseen words whose scores a task remembers.
REMEMBERED = 200_000


def count_words(text: str) -> Counter[str]:
    """Words of a text, lower-cased. Fractions, superscripts and other numerals, which the pattern takes for parts of words, divide them."""
    words = Counter(WORD.findall(text.lower()))
    for mixed in [w for w in words if not w.isalpha()]:
        n = words.pop(mixed)
        for word in "".join(c if c.isalpha() else " " for c in mixed).split():
            words[word] += n
    return words


def grams(word: str, n: int) -> list[str]:
    """Character sequences of length ``n`` of a word with ``<`` and ``>`` around it."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language of words (``tables[0]``) and of n-grams (``tables[n]``)."""

    languages: list[str]
    tables: list[dict[str, int]]
    scores: list[np.ndarray]
    remembered: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, smoothing: float = 0.5) -> LanguageModel:
        """Build the model from rows ``lang, n, term, count``."""
        languages = sorted(counts["lang"].unique())
        column = {lang: i for i, lang in enumerate(languages)}
        tables, scores = [], []
        for n in range(LONGEST + 1):
            rows = counts[counts["n"] == n]
            terms = {t: i for i, t in enumerate(sorted(rows["term"].unique()))}
            seen = np.zeros((len(terms), len(languages)))
            seen[rows["term"].map(terms).to_numpy(dtype=int), rows["lang"].map(column).to_numpy(dtype=int)] = rows["count"]
            total = seen.sum(axis=0) + smoothing * max(len(terms), 1)
            tables.append(terms)
            scores.append(np.log((seen + smoothing) / total))
        return cls(languages, tables, scores)

    def unseen(self, word: str) -> np.ndarray:
        """Mean score of the longest n-grams that any language knows; zeros if none."""
        got = self.remembered.get(word)
        if got is None:
            got = np.zeros(len(self.languages))
            for n in range(min(LONGEST, len(word) + 2), 0, -1):
                rows = [r for g in grams(word, n) if (r := self.tables[n].get(g)) is not None]
                if rows:
                    got = self.scores[n][rows].mean(axis=0)
                    break
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[word] = got
        return got

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score, and whether the text has letters but none that the model knows."""
        words = count_words(text or "")
        if not words or not self.languages:
            return UNDETERMINED, 0.0, bool(words)
        known, rows, times = self.tables[0], [], []
        total = np.zeros(len(self.languages))
        for word, n in words.items():
            row = known.get(word)
            if row is None:
                total += n * self.unseen(word)
            else:
                rows.append(row)
                times.append(n)
        if rows:
            total += np.asarray(times) @ self.scores[0][rows]
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), not total.any()


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            words: Counter[str] = Counter()
            for text in texts:
                words.update(count_words(text))
            found: Counter = Counter({(0, w): c for w, c in words.items()})
            for w, c in words.items():
                for n in range(1, LONGEST + 1):
                    for g in grams(w, n):
                        found[n, g] += c
            yield pd.DataFrame({"lang": lang, "n": [n for n, _ in found], "term": [t for _, t in found], "count": list(found.values())})


def train(labelled: DataFrame, max_documents: int = 4000, min_count: int = 3) -> LanguageModel:
    """Learn a model from ``doc_id, text, lang`` rows.

    About ``max_documents`` rows are used, so the model has a bounded size.
    Every language gives equally many, or all it has, so rare ones are learned
    too; those with the smallest hashes are taken. Rows with a null text or
    language teach nothing; without any row, every text is undetermined.
    """
    named = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("place"))
    sizes = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    each, left = 0, max(max_documents, LEAST_ROWS * len(sizes))
    for i, size in enumerate(sorted(sizes.values())):
        each = max(each, min(size, left // (len(sizes) - i)))
        left -= min(size, left // (len(sizes) - i))
    # Hashes below a limit hold about twice the rows needed, so that ranking them is a small job for the commonest language too.
    limits = labelled.sparkSession.createDataFrame([(lang, (min(1.0, (2 * each + 50) / size) * 2 - 1) * 2.0 ** 63) for lang, size in sizes.items()], "lang string, below double")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample = named.join(F.broadcast(limits), "lang").where(F.col("place").cast("double") <= F.col("below")).withColumn("rank", rank).where(F.col("rank") <= each).select("lang", "text")
    counts = (sample.repartition(8).mapInPandas(_count_terms, "lang string, n int, term string, count long")
              .groupBy("lang", "n", "term").agg(F.sum("count").alias("count")).where((F.col("count") >= min_count) | (F.col("n") == 1)))
    return LanguageModel.from_counts(counts.toPandas())


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score, unknown``; ``und`` and 0 for a text that is null or has no letter. Ties go to the first name.

    ``unknown`` tells that the text has letters, but the model knows none of them.
    """
    @F.pandas_udf("lang_pred string, score double, unknown boolean")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "unknown"])

    return identified(text)


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Keep documents whose language can be told, with a score of at least ``min_score``, and those in letters that the model never saw."""
    model = train(docs)
    found = identify(F.col("text"), model)
    return docs.where(((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score)) | found["unknown"])
