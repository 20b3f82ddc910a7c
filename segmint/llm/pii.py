"""Personal data: patterns first, then the terms that give the found values away.

Emails, IP addresses, card and phone numbers are protected entities. A term
beside an entity discloses it if the two occur together far more often than
the term occurs elsewhere. The measure is the pointwise mutual information
of term and entity over the corpus, as a share of the entity's own
information: 1 means that whoever reads the term knows the entity. Terms
above a threshold are generalised or removed wherever they occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import once, stage

#: Patterns by kind. Runs are matched from their first character on and without backtracking, so long ones cost one pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters of words, and a word that can be a term.
LETTER = r"[\p{L}\p{M}\p{N}]"
WORD = f"(?<!{LETTER}){LETTER}{{2,}}+"
#: Characters before and after an entity in which terms count as its context.
CONTEXT = 60
#: Matches or spans that are worked through in one go.
BLOCK = 256
#: Stands for letters and digits of entities when terms are looked for.
COVER = "\ua015"
#: Kind of the spans that the disclosure measure adds.
TERM = "term"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's digits pass the Luhn checksum."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    counted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda a, d: a + d) % 10 == 0


#: What a match must also satisfy.
CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255)),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK``.

    Work that walks through an array and appends to another copies it at each
    step. Doing so within blocks keeps texts with very many matches fast.
    """
    starts = lambda n: F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1)), F.lit(BLOCK)), lambda i: i <= n)
    return once(items, lambda a: F.transform(starts(F.size(a)), lambda i: F.slice(a, i, BLOCK)))


def _before(sizes: Column) -> Column:
    """The sum of all sizes before each one, and at the end of all."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda a, n: F.array_append(a, F.element_at(a, -1) + n))


def located(text: Column, pattern: str | Column, short: bool = False) -> Column:
    """All matches of a pattern, left to right, as ``start, end, value`` in code points, end exclusive.

    Texts known to be ``short`` are worked through in one go.
    """
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def step(a: Column, p: Column) -> Column:
        start = a["at"] + F.length(p["gap"])
        end = start + F.length(p["value"])
        span = F.struct(start.alias("start"), end.alias("end"), p["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(p["value"].isNull(), a["found"]).otherwise(F.concat(a["found"], F.array(span))).alias("found"))

    if short:
        return F.aggregate(parts, none, step)["found"]

    def placed(blocks: Column, starts: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda b, i: F.transform(b["found"], lambda s: F.struct(
            (s["start"] + F.get(starts, i)).alias("start"), (s["end"] + F.get(starts, i)).alias("end"), s["value"].alias("value")))))

    blocks = once(parts, lambda p: F.transform(_blocks(p), lambda b: F.aggregate(b, none, step)))
    return once(blocks, lambda b: once(_before(F.transform(b, lambda x: x["at"])), lambda starts: placed(b, starts)))


def pattern_spans(text: Column) -> Column:
    """Spans ``start, rank, kind, end, value`` of all kinds, sorted by start and then kind; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    needs = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][\x20-]?[0-9]")}

    def of(rank: int, kind: str) -> Column:
        found = F.filter(F.when(needs[kind], located(text, PATTERNS[kind])).otherwise(none), lambda s: CHECKS[kind](s["value"]))
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))

    return F.array_sort(F.concat(*[of(rank, kind) for rank, kind in enumerate(PATTERNS)]))


def _contexts(found: DataFrame) -> DataFrame:
    """Terms near each entity: ``_key, entity, page`` (a hash of the text), ``place`` (a hash of the surroundings) and the term's ``term, start, end``.

    Words that reach beyond the context don't count, nor do single letters. A mention without terms has one row with nulls.
    """
    # A block's spans share the piece of text around them, so a long text isn't read again for each mention.
    blocks = found.select("_key", "text", F.xxhash64("text").alias("page"), F.explode(_blocks(F.col("spans"))).alias("block")).select(
        "_key", "page", "block", "text", F.greatest(F.col("block")[0]["start"] - CONTEXT - 1, F.lit(0)).alias("base"), F.array_max("block.end").alias("last"))
    blocks = blocks.select("_key", "page", "block", "base", F.expr(f"substring(text, base + 1, last + {CONTEXT + 1} - base)").alias("around"))
    mentions = blocks.select("_key", "page", "base", "around", F.explode("block").alias("s")).select(
        "_key", "page", "base", "around", F.xxhash64("s.kind", F.lower("s.value")).alias("entity"), "s.start", "s.end", F.greatest(F.col("s.start") - CONTEXT - 1, F.lit(0)).alias("_from"))
    sides = mentions.select("_key", "entity", "page", "_from", F.col("end").alias("_to"), F.expr("substring(around, _from - base + 1, start - _from)").alias("left"),
                            F.expr(f"substring(around, end - base + 1, {CONTEXT + 1})").alias("right"))
    moved = lambda found, by: F.transform(found, lambda s: F.struct(F.lower(s["value"]).alias("term"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end")))
    left = F.filter(located(F.col("left"), WORD, short=True), lambda s: (s["start"] > 0) | (F.length("left") <= CONTEXT))
    right = F.filter(located(F.col("right"), WORD, short=True), lambda s: s["end"] <= CONTEXT)
    terms = F.concat(moved(left, F.col("_from")), moved(right, F.col("_to")))
    return sides.select("_key", "entity", "page", F.xxhash64("left", "right").alias("place"), F.explode_outer(terms).alias("t")).select("_key", "entity", "page", "place", "t.*")


def disclosing_terms(contexts: DataFrame, docs: DataFrame, min_contexts: int, threshold: float) -> DataFrame:
    """Pairs ``entity, term, disclosure`` at or above ``threshold``.

    A pair needs ``min_contexts`` different surroundings, so copies of a
    page are no evidence. Pairs, terms, entities and the total are all
    counted in different texts, so copies don't shift the measure either.
    """
    together = stage(contexts.where("term is not null").groupBy("entity", "term").agg(F.count_distinct("page").alias("both"), F.count_distinct("place").alias("places"))
                     .where(F.col("places") >= min_contexts).drop("places"), "together")
    if together.isEmpty():
        return together.withColumn("disclosure", F.lit(1.0))
    entities = contexts.groupBy("entity").agg(F.count_distinct("page").alias("of_entity"))
    pages = stage(docs.where("text is not null").groupBy(F.xxhash64("text").alias("page")).agg(F.count("*").alias("copies")), "different-texts")
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    # Each of a text's copies has its share of one, so the texts themselves needn't be brought together.
    of_term = (docs.withColumn("page", F.xxhash64("text")).join(pages.where("copies > 1"), "page", "left")
               .select(F.explode(words).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
               .join(together.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.round(F.sum("share")).alias("of_term")))
    n = pages.count()
    information = F.log(F.lit(n) / F.col("of_entity"))
    shared = F.log(F.col("both") * n / (F.greatest("of_term", "both") * F.col("of_entity")))
    return (together.join(entities, "entity").join(of_term, "term").withColumn("disclosure", F.when(information > 0, shared / information))
            .where(F.col("disclosure") >= threshold).select("entity", "term", "disclosure"))


def _words_to_replace(rows: DataFrame, telling: DataFrame, remove_at: float) -> DataFrame:
    """The telling terms of each text that has any, as it writes them: ``_key``, a ``pattern`` that finds them and the ``removed`` ones.

    A term that tells of several entities is treated as for the one it tells most about.
    """
    terms = telling.groupBy("term").agg((F.max("disclosure") >= remove_at).alias("remove"))
    written = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    held = rows.select("_key", F.explode(written).alias("word")).withColumn("term", F.lower("word")).join(terms, "term")
    pattern = F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join(F.collect_set("word"), "|"), F.lit(f")(?!{LETTER})"))
    return held.groupBy("_key").agg(pattern.alias("pattern"), F.collect_set(F.when(F.col("remove"), F.col("word"))).alias("removed"))


def find_personal_data(docs: DataFrame, min_contexts: int = 3, generalise_at: float = 0.8, remove_at: float = 0.95) -> DataFrame:
    """Find personal data and the terms that disclose it in ``doc_id, text`` rows.

    Returns one row per row: ``doc_id, text, spans`` (the patterns' spans)
    and ``all_spans`` (with the disclosing terms), each with ``start, rank,
    kind, end, value``; the value of a term is what replaces it. Null texts have no spans.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"), pattern_spans(F.col("text")).alias("spans"))
    contexts = stage(_contexts(rows.where(F.size("spans") > 0)), "contexts")
    telling = stage(disclosing_terms(contexts, docs, min_contexts, generalise_at), "telling")
    if telling.isEmpty():
        return rows.select("doc_id", "text", "spans", F.col("spans").alias("all_spans"))
    joined = rows.join(stage(_words_to_replace(rows, telling, remove_at), "telling-words"), "_key", "left")
    # Entities are covered, so that no term is found in them.
    covered = rewritten(F.col("text"), F.col("spans"), lambda s, done: F.regexp_replace(F.substring(s["value"], done + 1, F.length(s["value"])), LETTER, COVER))
    words = located(covered, F.col("pattern"))
    added = F.transform(words, lambda t: F.struct(t["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), F.lit(TERM).alias("kind"), t["end"].alias("end"),
                                                  F.when(F.array_contains("removed", t["value"]), "").otherwise("<TERM>").alias("value")))
    return joined.select("doc_id", "text", "spans", F.when(F.col("pattern").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", added))).alias("all_spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def rewritten(text: Column, spans: Column, instead: Callable[[Column, Column], Column]) -> Column:
    """A text with each span replaced by ``instead(span, done)``; ``done`` is how much of it an earlier span covers."""
    def within(block: Column, reached: Column, start: Column, end: Column) -> Column:
        piece = F.substring(text, start + 1, end - start)

        def walk(piece: Column) -> Column:
            def step(a: Column, s: Column) -> Column:
                gap = F.substring(piece, a["at"] - start + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
                return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.concat(a["out"], gap, instead(s, F.greatest(a["at"] - s["start"], F.lit(0)))).alias("out"))

            done = F.aggregate(block, F.struct(F.greatest(reached, start).alias("at"), F.lit("").alias("out")), step)
            return once(done, lambda d: F.concat(d["out"], F.when(d["at"] < end, F.substring(piece, d["at"] - start + 1, end - d["at"])).otherwise("")))

        return once(piece, walk)

    def joined(blocks: Column) -> Column:
        reach = F.aggregate(blocks, F.array(F.lit(0)), lambda a, b: F.array_append(a, F.greatest(F.element_at(a, -1), F.array_max(b["end"]))))
        start = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.coalesce(F.get(blocks, i)[0]["start"], F.length(text)))
        return once(reach, lambda r: F.array_join(F.transform(blocks, lambda b, i: within(b, F.get(r, i), start(i), start(i + 1))), ""))

    return F.when(F.size(spans) == 0, text).otherwise(once(_blocks(spans), joined))


def sanitised(text: Column, spans: Column) -> Column:
    """A text with each entity replaced by its kind in angle brackets and each telling term by its general form."""
    return rewritten(text, spans, lambda s, done: F.when(done > 0, "").when(s["kind"] == TERM, s["value"]).otherwise(F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """Documents with sanitised texts, all columns kept."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc_id"), "text")
    found = find_personal_data(whole, **settings)
    return found.select(*[(sanitised(F.col("text"), F.col("all_spans")) if c == "text" else F.col(f"doc_id.`{c}`")).alias(c) for c in docs.columns])
