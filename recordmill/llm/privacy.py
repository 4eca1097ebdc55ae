"""Removing personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The corpus
then shows which words reveal one of these entities: where a word occurs, how much does it
narrow down the entity? The measure is pointwise mutual information as a share of the
entity's own information, from document counts over the whole corpus. Words above the
threshold are removed from the documents that mention the entity. All work is done by
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import stored, table
from recordmill.llm.expressions import find_all, let

#: Patterns by kind, in the order that breaks ties of position. None can match twice from
#: different starts in one run of characters, so long runs are searched once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
WORD = r"\p{L}{3,}"
#: Characters on either side of an entity whose words may reveal it.
REACH = 80


def passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda x: F.length(F.ltrim(x, F.lit("0"))) <= 3
        return F.forall(F.split(value, r"\."), lambda x: part(x) & (F.substring(F.concat(F.lit("000"), F.ltrim(x, F.lit("0"))), -3, 3).cast("int") <= 255))
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def entity_spans(text: Column) -> Column:
    """Personal data as (start, kind, end, value), by start and kind; kinds count from 0."""
    return F.sort_array(F.concat(*[_of_kind(text, number, kind) for number, kind in enumerate(PATTERNS)]))


def _of_kind(text: Column, number: int, kind: str) -> Column:
    valid = F.filter(find_all(text, PATTERNS[kind]), lambda x: is_valid(kind, x["value"]))
    return F.transform(valid, lambda x: _span(x, number))


def _span(x: Column, kind: int) -> Column:
    return F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"), x["value"].alias("value"))


def revealing_terms(found: DataFrame, corpus: DataFrame, least_contexts: int, threshold: float) -> DataFrame:
    """(entity, term) where the term reveals the entity.

    ``found`` has ``number``, ``text`` and ``spans`` of the documents with entities, ``corpus``
    every text. All counts are of documents. A term must stand near the entity in
    ``least_contexts`` documents with different contexts, so neither copies of one passage nor
    a document that repeats itself are evidence. It reveals the entity if its mutual information
    is at least ``threshold`` of the entity's information, log(documents / those with it).
    """
    spans = found.select("number", "text", F.explode("spans").alias("x"))
    before = F.substring("text", F.greatest(F.col("x.start") - REACH, F.lit(0)) + 1, F.least(F.col("x.start"), F.lit(REACH)))
    after = F.substring("text", F.col("x.end") + 1, F.lit(REACH))
    near = spans.select(
        "number", F.xxhash64(F.lower("x.value")).alias("entity"), F.lower(F.concat(before, F.lit("|"), after)).alias("context")
    )
    terms = F.array_distinct(F.regexp_extract_all("context", F.lit(WORD), 0))
    pairs = near.select("number", "entity", F.xxhash64("context").alias("context"), F.explode(terms).alias("term"))
    together = (
        pairs.groupBy("entity", "term", "number")
        .agg(F.min("context").alias("context"))
        .groupBy("entity", "term", "context")
        .agg(F.count("*").alias("n"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("contexts"), F.sum("n").alias("n_both"))
        .where(F.col("contexts") >= least_contexts)
    )
    with_entity = near.select("number", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0))
    with_term = corpus.select(F.explode(F.transform(words, lambda w: F.xxhash64(w))).alias("hash")).groupBy("hash")
    with_term = with_term.agg(F.count("*").alias("n_term"))
    size = corpus.agg(F.greatest(F.count("*"), F.lit(1)).alias("n_all"))
    measured = together.withColumn("hash", F.xxhash64("term")).join(with_term, "hash").join(with_entity, "entity")
    # ``size`` is a single row.
    measured = measured.crossJoin(F.broadcast(size))
    both = F.least("n_both", "n_term", "n_entity")
    information = F.log(F.col("n_all") / F.col("n_entity"))
    mutual = F.log(F.col("n_all") * both / (F.col("n_term") * F.col("n_entity")))
    return measured.where((information > 0) & (mutual >= threshold * information)).select("entity", "term")


def find_personal_data(docs: DataFrame, keep: list[str], least_contexts: int = 3, threshold: float = 0.8) -> DataFrame:
    """``spans`` (start, kind, end, value) of personal data and revealing terms in every document.

    The ``keep`` columns come back inside ``row``; ``text`` is null where there are no spans.
    A null text is empty. Terms inside an entity's own span are part of it.
    """
    text = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.struct(*keep).alias("row"))
    spans = text.select("row", F.monotonically_increasing_id().alias("number"), let(F.col("text"), lambda t: F.struct(entity_spans(t).alias("spans"), t.alias("text"))).alias("x"))
    spans = stored(
        spans.select("row", "number", "x.spans", F.when(F.size("x.spans") > 0, F.col("x.text")).alias("text")), "personal"
    )
    found = spans.where("text IS NOT NULL")
    terms = revealing_terms(found, text.select("text"), least_contexts, threshold)
    entities = found.select("number", F.explode("spans").alias("x"))
    entities = entities.select("number", F.xxhash64(F.lower("x.value")).alias("entity")).distinct()
    per_doc = stored(entities.join(terms, "entity").groupBy("number").agg(F.collect_set("term").alias("terms")), "terms")
    both = spans.join(per_doc, "number", "left")
    return both.select("row", "text", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(_with_terms()).alias("spans"))


def _with_terms() -> Column:
    words = find_all(F.col("text"), WORD)
    inside = lambda w: F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
    revealing = F.filter(words, lambda w: F.array_contains("terms", F.lower(w["value"])) & ~inside(w))
    return F.sort_array(F.concat("spans", F.transform(revealing, lambda w: _span(w, len(PATTERNS)))))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span generalised to its kind in brackets; of overlapping spans the first names the whole."""
    label = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        new = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, label[s["kind"]])).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), new.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or words that reveal it."""
    found = find_personal_data(table(spark, tables_dir, "documents"), ["doc_id"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "row.doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(PATTERNS)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
