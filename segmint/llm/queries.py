"""Corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame over the whole tables there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm import decontaminate, language, line_dedup, mixing, pages, phrases, pii, quality, resample, simhash, toxicity, vectors, warc
from segmint.llm.common import new_shared_folder, read_corpus


def _fold(folds: int):
    """Fold of a document by the CRC-32 of its id's decimal text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds of five."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where(_fold(5) != 0)
    net = quality.train(docs, labels)
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the named languages of three folds of four."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_fold(4) != 2))
    named = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return named.select("doc_id", "held_out", "found.lang_pred", "found.score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds of three."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where(_fold(3) != 1)
    scored = toxicity.toxicity_scores(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of documents within 4 bits of each other."""
    docs = read_corpus(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those found by pattern."""
    found = pii.find_personal_data(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in pii.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(F.col("spans")), 256).alias("base_sha256"), pii.span_list(F.col("all_spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources with weights 1, 2, 3 in turn takes."""
    return mixing.words_taken(mixing.mix(read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and a digest of those items."""
    found = decontaminate.contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back with their payloads checked, and report each record."""
    rows = read_corpus(spark, data_dir, "pages").select("page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    warc.register(spark)
    folder = new_shared_folder(spark, "archives")
    warc.with_revisits(rows).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").option("payload", "false").option("verify", "true").load(folder)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(.*)>$", 1).try_cast("bigint")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", F.substring("payload_digest", 6, 40).alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_text(read_corpus(spark, data_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of at least 0.98."""
    found = vectors.near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"), min_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language of the documents."""
    return phrases.collocations(read_corpus(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that every document loses because ten documents have them, and a digest of the rest."""
    kept = line_dedup.drop_common_lines(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for resembling the benchmark texts, and its rank in a sample of a tenth."""
    return resample.resample(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
