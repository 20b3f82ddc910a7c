"""Classifiers on held-out rows, archives by round trip, and page texts."""

from __future__ import annotations

import glob
import gzip
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmint.llm import language, pages, quality, queries, toxicity, warc


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def area(rows, label):
    """Share of pairs of a positive and a negative row that the scores put in order."""
    good, bad = (np.array([r.score for r in rows if r[label] == k]) for k in (1, 0))
    return ((good[:, None] > bad[None]) + 0.5 * (good[:, None] == bad[None])).mean()


def held_out(spark, folder, job, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return job(spark, folder).where("held_out").join(labels, "doc_id").collect(), label


def test_quality_on_held_out_rows(spark, folder):
    assert area(*held_out(spark, folder, queries.quality_scores, "quality")) > 0.95


def test_toxicity_on_held_out_rows(spark, folder):
    assert area(*held_out(spark, folder, queries.toxicity_scores, "toxic")) > 0.85


def test_language_on_held_out_rows(spark, folder):
    named = queries.document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert named.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_texts_get_defined_scores(spark):
    texts = [(1, "plain words"), (2, None), (3, ""), (4, "1234 !!"), (5, "long " * 50_000), (5, "long " * 50_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    named = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(F.col("text"), language.train(docs)).alias("found")).collect()}
    assert [named[i].lang_pred for i in range(1, 6)] == ["en", "und", "und", "und", "en"]
    assert language.keep_identified(docs).count() == 3
    assert language.keep_identified(docs.limit(0)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), quality.train(docs, labels))).collect()]
    assert len(scores) == 6
    assert all(0 <= s <= 1 for s in scores)
    assert all(r.score == 0 for r in toxicity.toxicity_scores(docs, toxicity.train(docs, labels)).collect())


def test_rare_and_unnamed_languages_are_kept(spark):
    common = [(i, "the cat and the dog went home", "en") for i in range(600)] + [(1000 + i, "die Katze und der Hund gingen heim", "de") for i in range(600)]
    rare = [(2000 + i, "кошка и собака пошли домой", "ru") for i in range(3)]
    docs = spark.createDataFrame([*common, *rare, (3000, "η γάτα και ο σκύλος", None), (3001, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train(docs, max_documents=60)
    assert model.languages == ["de", "en", "ru"]
    assert model.predict("собака и кошка")[0] == "ru"
    assert language.keep_identified(docs).count() == 1204
    assert language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 1204


def test_convolution_covers_the_end_of_a_text():
    net = quality.fit(["good text " * 9 + "###", "good text " * 9] * 20, np.array([0, 1] * 20), epochs=30)
    assert net.score("good text " * 9 + "###") < 0.5 < net.score("good text " * 9)


def test_archives_round_trip_and_pushed_conditions(spark, tmp_path):
    big = b"x" * 3000 + b"\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a", big), (2, "http://b\nX-Bad: 1", big), (3, None, b"tiny"), (4, "http://c", b"tiny"), (5, "http://d", b""), (6, "http://e", os.urandom(3_000_000))]
    warc.register(spark)
    path = str(tmp_path / "archives")
    warc.with_revisits(spark.createDataFrame(rows, "page_id long, uri string, payload binary")).write.format("warc").mode("append").save(path)
    records = {r.record_id: r for r in spark.read.format("warc").option("verify", "true").load(path).collect()}
    assert len(records) == 6
    assert records["<urn:page:1>"].record_type == "revisit"
    assert records["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert records["<urn:page:1>"].payload_bytes == len(big)
    assert all(bytes(records[f"<urn:page:{i}>"].payload) == p for i, _, p in rows if i != 1)
    revisits = spark.read.format("warc").option("payload", "false").load(path).where("record_type = 'revisit'")
    assert [r.record_id for r in revisits.collect()] == ["<urn:page:1>"]


def test_payloads_of_unwanted_records_are_not_decoded(spark, tmp_path):
    warc.register(spark)
    path = str(tmp_path / "archives")
    rows = [(1, "http://a", os.urandom(3_000_000)), (2, "http://b", b"wanted"), (3, "http://c", os.urandom(100_000)), (4, "http://d", b"")]
    records = warc.with_revisits(spark.createDataFrame(rows, "page_id long, uri string, payload binary")).coalesce(1).sortWithinPartitions("target_uri")
    records.write.format("warc").mode("append").save(path)
    # Damage the first and third payload: whoever decodes them fails.
    (archive,) = glob.glob(f"{path}/*.warc.gz")
    with open(archive, "r+b") as file:
        for at in (1_000_000, os.path.getsize(archive) - 50_000):
            file.seek(at)
            file.write(bytes(1000))
    read = spark.read.format("warc")
    assert [bytes(r.payload) for r in read.load(path).where("target_uri = 'http://b'").collect()] == [b"wanted"]
    assert sorted(r.payload_bytes for r in read.option("payload", "false").load(path).collect()) == [0, 6, 100_000, 3_000_000]
    with pytest.raises(Exception, match="invalid|incorrect"):
        read.option("payload", "true").load(path).collect()


def test_archives_by_others_are_read_whole(spark, tmp_path):
    def record(name, content, kind="response", media="application/http"):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nContent-Type: {media}\r\nContent-Length: {len(content)}\r\n\r\n"
        return head.encode() + content + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    long = os.urandom(2_000_000)
    parts = [record("a", http + b"one"), record("b", b"software: x\r\n", "warcinfo", "application/warc-fields"), record("c", http + long),
             record("d", b"no header at all"), record("e", http), record("f", b"")]
    (tmp_path / "deep" / "er").mkdir(parents=True)
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "deep" / "single.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "deep" / "er" / "together.warc.gz").write_bytes(gzip.compress(b"".join(parts[:4])) + gzip.compress(b"".join(parts[4:])))
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("no archive")
    warc.register(spark)
    found = Counter((r.record_id, bytes(r.payload), r.payload_bytes) for r in spark.read.format("warc").load(str(tmp_path)).collect())
    payloads = {"a": b"one", "b": b"software: x\r\n", "c": long, "d": b"no header at all", "e": b"", "f": b""}
    assert found == {(k, v, len(v)): 3 for k, v in payloads.items()}
    last = spark.read.format("warc").option("payload", "false").load(str(tmp_path)).where("record_id = 'e'")
    assert [r.payload_bytes for r in last.collect()] == [0, 0, 0]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts)[:1_000_000])
    with pytest.raises(Exception, match="archive ends inside a record"):
        spark.read.format("warc").option("payload", "false").load(str(tmp_path / "plain.warc")).collect()


def test_no_pages_make_no_records(spark, tmp_path):
    warc.register(spark)
    none = spark.createDataFrame([], "page_id long, uri string, url string, html string, payload binary")
    warc.with_revisits(none).write.format("warc").mode("append").save(str(tmp_path / "archives"))
    assert spark.read.format("warc").load(str(tmp_path / "archives")).count() == 0
    assert pages.extract_text(none).count() == 0


def test_page_text_without_site_templates(spark):
    box = "<div><ul><li>Join our <b>club</b></li></ul></div>"
    rows = [(i, f"https://site.example/{i}", f"<nav>Menu</nav><article><h1>Title {i}</h1>{box}<p>Body &amp; soul<br>of\n page {i}<p>Same line</article>"
             "<div class='comments'><article>me too</article></div><footer>end</footer>") for i in range(12)]
    rows += [(50, None, None), (51, "nonsense", ""), (52, "https://other.example/", f"<main>{box}<script>var a='<p>';</script><p>Kept</main>"), (52, "https://other.example/", "<p>cut off &am")]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = sorted((r.page_id, r.text) for r in found.collect())
    assert texts[:12] == [(i, f"Title {i}\nBody & soul of page {i}\nSame line") for i in range(12)]
    assert texts[12:] == [(50, ""), (51, ""), (52, "Join our club\nKept"), (52, "cut off &am")]


def test_layout_names_do_not_remove_the_article():
    story = "<h1>Title</h1><p>The whole story</p>"
    for page in (f'<div class="content-sidebar-wrap"><main>{story}</main></div>', f'<div class="site-content no-sidebar"><article>{story}</article></div>',
                 f'<article class="post category-social tag-search">{story}</article>', f'<div id="search"><div class="sidebar"><main>{story}</main></div></div>',
                 f'<main><div class="banner"><article>{story}</article></div></main>', f'<div class="content-sidebar-wrap">{story}</div>'):
        extra = '<div class="sidebar"><p>Short</p></div><div class="related-posts"><article>Another story, longer than this one</article></div><div class="cookie-banner">Accept</div>'
        assert pages.main_text(page + extra, set()) == "Title\nThe whole story", page
    assert pages.main_text(f'<div>{story}</div><div class="sidebar"><article>Teaser</article></div>', set()) == "Title\nThe whole story"


def test_shared_article_content_is_no_template(spark):
    box, table = "<div>Join our club</div>", "<table><tr><td>Yen<td>Euro</table>"
    body = "<section><p>A long report that many pages print again</section><section><p>It has a second part</section>"
    copies = [f"<article><h1>Report</h1><div>{body}</div><p>Day {i}</p>{box}</article>" for i in range(12)]
    parts = [f"<article><h1>Report</h1>{body}<p>Day {i}</p>{box}</article>" for i in range(12)]
    plain = [f"<div>{body}</div><p>Day {i}</p>{box}" for i in range(12)]
    others = [f"<article><p>Story number {i} of this large site</p>{table if i < 10 else ''}{box}</article>" for i in range(1100)]
    rows = [(site * 10_000 + i, f"https://site{site}.example/{i}", html) for site, pages_ in enumerate((copies, parts, plain, others)) for i, html in enumerate(pages_)]
    # The first three sites also have articles of their own with the box.
    rows += [(90_000 + i, f"https://site{i % 3}.example/own{i}", f"<article><p>Own story number {i} of the site</p>{box}</article>") for i in range(60)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    report = "A long report that many pages print again\nIt has a second part"
    for i in range(12):
        assert found[i] == found[10_000 + i] == f"Report\n{report}\nDay {i}"
        assert found[20_000 + i] == f"{report}\nDay {i}"
    assert all(found[30_000 + i] == f"Story number {i} of this large site" + "\nYen\nEuro" * (i < 10) for i in range(1100))
    assert all(found[90_000 + i] == f"Own story number {i} of the site" for i in range(60))


@pytest.mark.parametrize("part", ["<div>x ", "<a b\"c='d>x ", "<p it's>x ", "<article>x ", "<nav class=menu><main>x "])
def test_long_malformed_pages_are_read_whole_in_linear_time(part):
    began = time.monotonic()
    page = part * (400_000 // len(part))
    text = pages.main_text(page, set())
    pages.evidence(page)
    assert time.monotonic() - began < 30
    assert "x" in text or "<nav" in part


def test_a_stray_quote_ends_with_its_tag():
    assert pages.main_text('<p>one</p><p title="a>two</p><p>three</p>', set()) == "one\ntwo\nthree"
    assert pages.main_text('<p title="a > b">one</p>', set()) == "one"
