"""Near-duplicate documents and vectors, and connected components, against brute force on small rows."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from segmint.llm import simhash, vectors
from segmint.llm.components import connected_components


def lowest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_stars_and_noise(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, j) for j in range(101, 130)] + [(5, 5), (7, None), (200, 90), (90, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = lowest_reachable(range(300), [e for e in edges if None not in e])
    assert found == {n: expected[n] for e in edges if None not in e and e[0] != e[1] for n in e}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_bits_are_set_in_over_half_of_the_shingles():
    text = "One  two\tTHREE four five É"
    words = ["one", "two", "three", "four", "five", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.simhash(text, 4) % (1 << 64) == expected
    assert simhash.simhash("two words", 4) % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.simhash(None, 4) == simhash.simhash(" \n", 4) == 0


@pytest.mark.parametrize(("pieces", "crowded"), [(2, 400), (2, 3), (1, 400)])
def test_near_fingerprints_connect_what_all_pairs_connect(spark, pieces, crowded):
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(-(1 << 63), (1 << 63) - 1, 12)} | {0, -1, -(1 << 63)}
    for base in list(values)[:6]:
        for _ in range(6):
            changed = base
            for bit in rng.choice(64, rng.integers(1, 7), replace=False):
                changed ^= 1 << int(bit)
            values.add(int(np.uint64(changed % (1 << 64)).astype(np.int64)))
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, pieces, crowded).collect()
    close = [(a, b) for a in values for b in values if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 4]
    assert all(bin((r.a ^ r.b) % (1 << 64)).count("1") <= 4 for r in links)
    assert lowest_reachable(values, [(r.a, r.b) for r in links]) == lowest_reachable(values, close)


def test_groups_with_nulls_copies_and_repeated_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(3, "same text of five words", "x"), (1, "same text of five words", "y"), (1, "same text of five words", "y"), (4, None, "x"), (2, "", "x"),
            (9, long, "x"), (8, long + " end", "x"), (None, "no id at all here", "x"), (7, "entirely different words stand here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert {k: found[k] for k in (1, 2, 3, 4, 7)} == {1: 1, 2: 2, 3: 1, 4: 2, 7: 7}
    assert found[9] == found[8] == 8
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "7", "8", "None"]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_vectors_link_like_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [c + rng.normal(scale=0.03, size=16) * np.linalg.norm(c) / 4 for c in centres for _ in range(8)]
    rows = [(i, [float(x) for x in p], i % 3 if i % 11 else None) for i, p in enumerate(points)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [], 1), (904, [1.0, None], 1), (905, rows[1][1], 1), (906, rows[1][1], 1)]
    rows += [(i, rows[4][1], 1) for i in range(1000, 1080)] + [(None, rows[4][1], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(df, min_cosine=0.98, codewords=4).collect()}
    usable = [(i, np.array(v, dtype=np.float32).astype(float), lab) for i, v, lab in rows if i is not None and lab is not None and v is not None and len(v) == 16 and np.linalg.norm(v) > 0]
    cos = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    linked = [(i, j) for i, a, la in usable for j, b, lb in usable if i < j and la == lb and cos(a, b) >= 0.98]
    counts = {i: sum(i in e for e in linked) for i in found}
    assert len(linked) > 20
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.9 * sum(counts.values())
    assert all(r.n_links <= counts[i] for i, r in found.items())
    assert found[1079].n_links == counts[1079] >= 80
    assert found[None].n_links == 0
    assert found[906].component_id == found[905].component_id == lowest_reachable(found, linked)[905]
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_a_link_counts_at_both_ends_even_if_one_search_finds_it(spark):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    first = unit(rng.normal(size=(400, 24)))
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1)[:, None] * first)
    second = 0.981 * first + np.sqrt(1 - 0.981 ** 2) * aside
    rows = [(2 * i + j, [float(x) for x in v], 1) for i, pair in enumerate(zip(first, second, strict=True)) for j, v in enumerate(pair)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(0, 100, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    # A low target leaves many pairs to one search, and some to none.
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(df, recall=0.3).collect()}
    for i in range(0, 800, 2):
        linked = found[i + 1][0] > 0
        copies = int(i < 100)
        assert found[i] == (linked + copies, i) and found[i + 1] == ((1 + copies) * linked, i if linked else i + 1)
    assert 400 > sum(found[i + 1][0] > 0 for i in range(0, 800, 2)) > 100


def test_codebooks_grow_with_the_vectors():
    words = [vectors.codewords_for(n) for n in (0, 5_000, 500_000, 5_000_000)]
    assert words == [16, 16, 125, 396]
