"""Personal data, decontamination and mixing against plain Python, on rows made up for the tests."""

from __future__ import annotations

import re
import time

import pandas as pd
from pyspark.sql import functions as F

from segmint.llm import decontaminate, language, mixing, pii

#: Invented values; none belongs to anyone.
PERSONAL = [
    "write to a.b+c@mail.example.org_x@y.zz or ..@-.- now", "hosts 10.0.0.256 1.2.3.4.5.6.7.8 and 0001.2.3.4", "card 4111 1111-1111 1111, not 4111 1111 1111 1112",
    "call +49 (30) 1234-5678. or +1 2", "12" * 40 + " 4111111111111111", "é😀 mail ü@x.yy z@x.yy +4930123456789", "", None, "@ + . 1.1 " * 50, "a" * 5000 + "@b.cc",
]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}", "card": r"[0-9](?:[\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def test_pattern_spans_match_plain_regular_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in pii.find_personal_data(docs).select("doc_id", pii.span_list(F.col("spans")).alias("s")).collect()}
    for i, text in enumerate(PERSONAL):
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if accepted(kind, m.group())]
        assert found[i] == ",".join(s[2] for s in sorted(spans)), text


def test_terms_that_give_an_entity_away_are_removed(spark):
    telling = [(i, f"note{'abcdefgh'[i]} says Zanzibaro answers at boss@firm.example quickly{'abcdefgh'[i]} every time", "x") for i in range(8)]
    plain = [(100 + i, f"every time someone says something number {i} answers come", None) for i in range(60)]
    docs = spark.createDataFrame(telling + plain, "doc_id long, text string, spans string")
    clean = pii.sanitise(docs)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns
    assert all("<EMAIL>" in texts[i] and "Zanzibaro" not in texts[i] and "says" in texts[i] for i in range(8))
    assert all(texts[i] == t for i, t, _ in plain)
    assert pii.sanitise(docs.limit(0)).count() == 0


def test_copies_of_a_page_do_not_hide_a_telling_term(spark):
    # Invented name and address; one of three pages has 40 copies.
    pages = [f"{w}one asked, Zanzibaro of boss@firm.example replied {w}two" for w in ("first", "second", "third")]
    texts = [*pages, *pages[:1] * 40, *(f"someone asked about number {i} and someone replied" for i in range(60))]
    clean = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.text for r in clean.collect()}
    assert all("Zanzibaro" not in t for t in found.values())
    assert all("asked" in t and "replied" in t for t in found.values())


def test_telling_terms_go_wherever_they_occur(spark):
    # Invented name and address.
    texts = [f"{w}one asked, Zanzibaro of boss@firm.example replied {w}two" + f" and {w}three" * 20 + " before ZANZIBARO left" for w in ("first", "second", "third")]
    texts += ["Years later Zanzibaro, or zanzibaro's heirs, replied", "Zanzibarology asked"] + [f"someone asked about number {i} and someone replied" for i in range(300)]
    clean = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = [r.text for r in clean.orderBy("doc_id").collect()]
    assert not any(re.search(r"zanzibaro\b", t, re.I) for t in found)
    assert all(t.endswith("left") and "asked" in t for t in found[:3])
    assert re.fullmatch("Years later (<TERM>)?, or (<TERM>)?'s heirs, replied", found[3])
    assert found[4:] == texts[4:]


def test_short_names_and_names_at_the_edge_of_a_text_are_terms(spark):
    # Invented names and addresses.
    texts = [t for w in ("first", "second", "third") for t in (f"Zanzibaro boss@firm.example {w}", f"{w} clerk@firm.example Quimbolo", f"{w} asked Xu at chief@firm.example", f"{w} asked zed77 of night@firm.example")]
    texts += [f"first, second or third asked at number {i} of the firm" for i in range(300)]
    clean = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = [r.text for r in clean.orderBy("doc_id").collect()]
    assert not any(name in t for t in found for name in ("Zanzibaro", "Quimbolo", "Xu", "zed77"))
    assert found[12:] == texts[12:]


def test_contamination_matches_a_window_search(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = [(1, item), (2, item), (2, item), (3, "three short words"), (4, ""), (5, None), (None, item), (6, "a a a a a a a a a a a")]
    docs = [(1, f"before {item.upper()} after"), (2, "x " + " ".join(item.split()[:9])), (3, "THREE, short... words! three short words"), (4, None), (5, ""),
            (6, "a " * 30), (7, "filler " * 5000 + " ".join(item.split()[1:11]) + " tail"), (7, "same id"), (None, "no id")]
    found = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = []
    for i, text in docs:
        hit, seen, own = set(), set(), words(text)
        for name, other in items:
            w = words(other)
            n = min(10, len(w))
            windows = {tuple(w[a:a + n]) for a in range(len(w) - n + 1)} if n and name is not None else set()
            for a in range(len(own) - n + 1):
                if tuple(own[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    seen.add(str(name))
        expected.append((i, len(own), len(hit), sorted(seen)))
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found)
    none = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string"))
    assert none.agg(F.sum("n_hit")).first()[0] == 0


def test_mix_reaches_targets_and_repeats_at_most_three_times(spark):
    sizes = {"a": [5] * 40, "b": [30, 0, 7], "c": [2], None: [900], "d": []}
    rows = [(i, s, " ".join(["w"] * n)) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)] + [(500, "e", None), (500, "e", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixture = mixing.mix(docs, block_words=16)
    found = mixing.words_taken(mixture).collect()
    total, weight = sum(map(sum, sizes.values())), {"a": 1, "b": 2, "c": 3, "e": 1, None: 2}
    size = {s: sum(sizes.get(s, [])) for s in weight}
    target, capped = {}, set()
    while True:
        left = total - sum(3 * size[s] for s in capped)
        target = {s: 3 * size[s] if s in capped else left * w / sum(weight[o] for o in weight if o not in capped) for s, w in weight.items()}
        over = {s for s in weight if target[s] > 3 * size[s] + 1e-9}
        if not over:
            break
        capped |= over
    source = {i: s for i, s, _ in rows}
    for s in weight:
        assert abs(sum(r.taken for r in found if source[r.doc_id] == s) - target[s]) <= 1
        assert all(abs(r.target - target[s]) < 1e-6 for r in found if source[r.doc_id] == s)
    assert len(found) == len(rows)
    assert all(r.taken <= 3 * r.size for r in found)
    assert sorted(mixing.words_taken(mixing.mix(docs, block_words=16)).collect()) == sorted(found)
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in found)
    assert mixing.words_taken(mixing.mix(docs.limit(0))).count() == 0


def test_long_logs_keep_every_address_in_linear_time(spark):
    # Made-up server log of 20,000 addresses; time limits are generous, work in the square of the matches takes minutes.
    log = "\n".join(f"10.{i % 250}.{i // 250}.7 ok" for i in range(20_000))
    began = time.monotonic()
    row = pii.sanitise(spark.createDataFrame([(1, log)], "doc_id long, text string")).first()
    assert row["text"] == "\n".join(["<IP> ok"] * 20_000) and time.monotonic() - began < 60


def test_spans_are_placed_alike_in_blocks_and_in_one_go(spark):
    text = "é 1.2.3.4 😀 " * 700 + "x"
    df = spark.createDataFrame([(text,), ("",), ("1.2.3.4",)], "text string")
    both = df.select(pii.located(F.col("text"), pii.PATTERNS["ip"]).alias("a"), pii.located(F.col("text"), pii.PATTERNS["ip"], short=True).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in both) and [len(r["a"]) for r in both] == [700, 0, 1]
    assert all(text[s["start"]:s["end"]] == "1.2.3.4" for s in both[0]["a"])


def test_numerals_are_no_letters():
    model = language.LanguageModel.from_counts(pd.DataFrame({"lang": ["en"], "n": [0], "term": ["a"], "count": [1]}))
    assert model.predict("½ ² 5² ①")[0] == "und" and model.predict("½ a")[0] == "en"


def test_slots_of_an_earlier_mix_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 7), (2, "d e", None, 8)], "doc_id long, text string, source string, mix_slot int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == ["doc_id", "text", "source", "mix_slot"] and {r["doc_id"] for r in mixed.collect()} == {1, 2}
