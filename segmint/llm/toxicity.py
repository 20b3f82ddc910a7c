"""Toxicity by gradient-boosted trees over dense text features, with isotonic calibration.

The features are rates per word or character: terms of a lexicon, lexicon
terms near a second-person word, capitals, shouting punctuation and words
with symbols or digits inside. All are computed by Spark's text functions.
The lexicon starts from ``INSULTS`` and grows by words and word beginnings
that occur almost only in toxic training documents, whatever their language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stage
from segmint.llm.quality import labelled_sample

#: Insults that count from the start.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting")
#: Second-person words in English, French, German and Spanish.
SECOND_PERSON = ("you", "your", "yours", "youre", "tu", "te", "toi", "ton", "vous", "votre", "du", "dich", "dir", "dein", "ihr",
                 "euch", "usted", "ustedes", "tú", "ti", "contigo")
FEATURES = ("lexicon_rate", "lexicon_terms", "second_person_near", "capital_rate", "punctuation_rate", "obfuscated_rate", "words_log")
#: Lengths of word beginnings that may join the lexicon.
STEMS = range(4, 9)


def learn_lexicon(sample: DataFrame, min_documents: int = 4, min_share: float = 0.85, max_terms: int = 200) -> list[str]:
    """Lexicon terms from ``text, label`` rows; a term that ends in ``*`` stands for any ending.

    A term joins if at least ``min_documents`` toxic texts have it and at
    least ``min_share`` of all texts with it are toxic.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))

    def stems(n: int) -> Column:
        return F.transform(F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    seen = (sample.select("label", words.alias("words")).select("label", F.explode(F.array_distinct(F.concat("words", *map(stems, STEMS)))).alias("term"))
            .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")))
    found = (seen.where((F.col("toxic") >= min_documents) & (F.col("toxic") >= min_share * F.col("all")))
             .orderBy(F.desc("toxic"), F.length("term"), "term").limit(10 * max_terms).collect())
    terms = list(INSULTS)
    for row in found:
        covered = any(row.term.startswith(t[:-1]) if t.endswith("*") else row.term == t for t in terms)
        if not covered and len(terms) < max_terms:
            terms.append(row.term)
    return terms


def _alternatives(lexicon: list[str]) -> str:
    """Pattern of all terms, grouped by first letter so that most words are passed over at once."""
    by_letter: dict[str, list[str]] = {}
    for term in sorted(lexicon):
        rest = re.escape(term[1:-1]) + r"\p{L}*+" if term.endswith("*") else re.escape(term[1:]) + r"(?!\p{L})"
        by_letter.setdefault(term[0], []).append(rest)
    return "(?:" + "|".join(f"{letter}(?:{'|'.join(rests)})" for letter, rests in by_letter.items()) + ")"


def features(text: Column, lexicon: list[str]) -> list[Column]:
    """The columns named in ``FEATURES``; a null or empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    lower = F.lower(text)
    term, letters = _alternatives(lexicon), "".join(sorted({t[0] for t in lexicon}))
    you = "(?:" + "|".join(SECOND_PERSON) + r")(?!\p{L})"
    gap = r"[^\p{L}]+(?:\p{L}+[^\p{L}]+){0,4}?"
    removed = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    words = F.greatest(F.size(F.split(text, r"\s+")), F.lit(1))
    chars = F.greatest(F.length(text), F.lit(1))
    hits = F.regexp_count(lower, F.lit(rf"(?=[{letters}])(?<!\p{{L}}){term}"))
    near = F.when(hits > 0, F.regexp_count(lower, F.lit(rf"(?<!\p{{L}})(?:{you}{gap}{term}|{term}{gap}{you})"))).otherwise(0)
    odd = F.regexp_count(text, F.lit(r"\p{L}[0-9@$*!]+\p{L}"))
    values = (hits / words, F.least(hits, F.lit(20)), near / words, removed(r"\p{Lu}+") / chars, removed(r"[!?*#$%&]+") / chars, odd / words, F.log1p(words))
    return [v.cast("double").alias(n) for n, v in zip(FEATURES, values, strict=True)]


@dataclass
class ToxicityModel:
    lexicon: list[str]
    trees: PipelineModel | None
    calibration: object | None


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, rounds: int = 25, depth: int = 3) -> ToxicityModel:
    """Learn from the ``toxic`` labels of at most ``max_documents`` documents.

    Four fifths of them, by hash of the text, grow the trees; the rest
    calibrate. With labels of one class only, no model results and every
    text scores 0 if it has no lexicon term, else 1.
    """
    sample = stage(labelled_sample(docs, labels, "toxic", max_documents).select(F.coalesce("text", F.lit("")).alias("text"), "label"), "toxic-sample")
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    lexicon = learn_lexicon(sample.where(part > 0))
    rows = stage(sample.select(F.col("label").cast("double"), part.alias("part"), *features(F.col("text"), lexicon)), "toxic-features")
    rows = rows.repartition(1).sortWithinPartitions("part", "label", *FEATURES)
    seen = {(r.train, r.label) for r in rows.select((F.col("part") > 0).alias("train"), "label").distinct().collect()}
    if len(seen) < 4:
        return ToxicityModel(lexicon, None, None)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    vectors = assembler.transform(rows).cache()
    trees = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=depth, stepSize=0.2, seed=11).fit(vectors.where("part > 0"))
    held = trees.transform(vectors.where("part = 0")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)
    vectors.unpersist()
    return ToxicityModel(lexicon, PipelineModel([assembler, trees]), calibration)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; score is the calibrated probability of toxicity."""
    rows = docs.select("doc_id", *features(F.col("text"), model.lexicon))
    if model.trees is None:
        return rows.select("doc_id", F.when(F.col("lexicon_terms") > 0, 1.0).otherwise(0.0).alias("score"))
    raw = model.trees.transform(rows).select("doc_id", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
