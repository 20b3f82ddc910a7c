"""Common lines, phrases and target-like samples against plain Python over small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from segmint.llm.line_dedup import drop_common_lines, keep_bitmaps
from segmint.llm.phrases import count_pairs, collocations
from segmint.llm.resample import resample

LOW = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _docs(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def _texts(n=60, seed=3):
    rng = random.Random(seed)
    words = ["new", "York", "city", "İstanbul", "rain", "de facto", "a", "the", "½"]
    lines = [" Share THIS page\t", "share this page", "", "   ", "one", "x" * 50, "ÄÖ licence"]
    made = ["\n".join(rng.choice([rng.choice(lines), " ".join(rng.choices(words, weights=range(9, 0, -1), k=rng.randint(1, 12))) + rng.choice([".", "", "; ok"])])
                      for _ in range(rng.randint(1, 9))) for _ in range(n)]
    return [*made, None, "", "\n\n", "word " * 20_000, "\n".join(["same line"] * 5_000)]


def test_common_lines_match_plain_python(spark):
    texts = _texts()
    docs = _docs(spark, list(enumerate(texts))).selectExpr("*", "'x' AS at", "1 AS copy", "2 AS keep", "3 AS n_lines")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOW)
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    found = {r["doc_id"]: r for r in drop_common_lines(docs, min_docs=8).collect()}
    assert len(found) == len(texts) and sum(r["n_dropped"] for r in found.values()) > 50
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 8]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_keep_bitmaps_hold_runs_of_kept_lines(spark):
    docs = _docs(spark, [(1, "a\nfoot\nb\nc\nfoot"), (2, "foot"), (3, "d"), (None, "Foot \ne")])
    found = {r["doc_id"]: [tuple(k) for k in r["keep"]] for r in keep_bitmaps(docs, min_docs=3).collect()}
    assert found == {1: [(0, 1), (2, 2)], 2: [], None: [(1, 1)]}


def test_repeated_rows_are_one_document_for_common_lines(spark):
    docs = _docs(spark, [(1, "a\nb")] * 5 + [(2, "a"), (2, "c")])
    assert {(r["text"], r["n_dropped"]) for r in drop_common_lines(docs, min_docs=3).collect()} == {("a\nb", 0), ("a", 0), ("c", 0)}
    assert drop_common_lines(docs, min_docs=2).where("doc_id = 1 and text = 'b'").count() == 5
    assert drop_common_lines(docs.limit(0)).count() == 0


def _plain_collocations(rows, max_words, least, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOW)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i:i + k]]}
        scored = []
        for p in candidates.keys() - absorbed:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        result |= {(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return result


@pytest.mark.parametrize("head", [1_000_000, 3])
def test_collocations_match_plain_python(spark, head):
    rows = [(random.Random(i).choice(["en", "tr", None]), t) for i, t in enumerate(_texts(150))]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "7 AS rank", "'k' AS key", "0 AS row")
    found = [tuple(r) for r in collocations(docs, min_count=5, top=40, head=head).collect()]
    assert len(found) > 60 and len(found) == len(set(found))
    assert set(found) == _plain_collocations(rows, 4, 5, 40)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_pair_counts_agree_between_tiles_and_sorting():
    rng = np.random.default_rng(1)
    x, y = (np.concatenate([rng.integers(1, 900, 200_000), rng.integers(1, 40_000, 5_000)]) for _ in range(2))
    keys, n = count_pairs(x << 32 | y)
    assert dict(zip(keys.tolist(), n.tolist())) == Counter((x << 32 | y).tolist())


@pytest.mark.parametrize("run", [1, 3])
def test_resampling_matches_plain_python(spark, run):
    texts = [*_texts(80), "a-b  c", "ünï çode_1"]
    target = ["rain in the city", None, "City rain"]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        words = word.findall((text or "").translate(LOW))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 500 for k in range(1, run + 1) for i in range(len(words) - k + 1)]

    found = {i: buckets(t) for i, t in enumerate(texts)}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in buckets(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    wanted = {}
    for i, (words, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(sha256(f"9:{i}".encode()).hexdigest()[:8], 16)
        wanted[i] = [words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))]
    order = sorted((i for i in wanted if wanted[i][0] >= 5), key=lambda i: (-wanted[i][3], i))
    ranks = {i: r + 1 for r, i in enumerate(order[:len(order) * 30 // 100])}
    docs = _docs(spark, list(enumerate(texts))).selectExpr("*", "'c' AS words", "1 AS rank", "2 AS found")
    rows = resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, min_words=5, max_run=run, buckets=500, seed=9).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows} == {i: [*w[1:], ranks.get(i)] for i, w in wanted.items()}


def test_resampling_of_empty_tables(spark):
    none = _docs(spark, [])
    assert resample(none, none).count() == 0
    assert [tuple(r)[1:3] for r in resample(_docs(spark, [(None, None), (1, "a")]), none).collect()].count((0, 0)) == 1
