"""Quality rules for documents, with lines that many documents of a host share.

Normalised lines are hashed, and each is counted once for every different document of its
host. Lines over the limit are taken for page furniture and removed. A document that is left
with little is rejected, as are very short and very repetitive ones. All work is done by
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import stored, table
from recordmill.llm.expressions import let

SPACE = r"[ \t-\r]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of five words that the text holds more than once."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(pairs: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(pairs, j)["h"] == pairs[i]["h"], F.lit(False))
            marked = F.transform(pairs, lambda p, i: F.when(same(i, i - 1) | same(i, i + 1), p["i"]))
            return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

        def cover(at: Column) -> Column:
            steps = F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        return let(ordered, lambda pairs: let(places(pairs), cover))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    count = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case and white space."""
    return F.xxhash64(_normal(line))


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), f"{SPACE}+", " "))


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose hashes are given."""
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(hashes, line_hash(x)))
    return F.when(F.size(hashes) > 0, F.array_join(left, "\n")).otherwise(text)


def describe(docs: DataFrame, keep: list[str], host: str) -> DataFrame:
    """Counts of every whole text, with the hashes and word counts of its normalised lines.

    Written once, so that later steps read no text. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    plain = docs.select(F.struct(*keep).alias("row"), F.col(host).cast("string").alias("host"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    line = lambda x: let(_normal(x), lambda n: F.struct(F.xxhash64(n).alias("line"), (F.length(n) - F.length(F.translate(n, " ", "")) + 1).alias("words")))
    counts = let(
        split_words(F.col("text")),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words")),
    )
    by_line = let(
        lines,
        lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"), F.transform(x, line).alias("lines")),
    )
    described = plain.select(
        F.monotonically_increasing_id().alias("number"),
        "row",
        "host",
        F.xxhash64("text").alias("text_hash"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        counts.alias("counts"),
        by_line.alias("by_line"),
    )
    return stored(described, "described").select("*", "counts.*", "by_line.*").drop("counts", "by_line")


def judge(
    docs: DataFrame,
    keep: list[str],
    host: str = "source",
    most_documents: int = 20,
    most_removed: float = 0.5,
) -> DataFrame:
    """Counts and verdict for every document, with the ``keep`` columns inside ``row``.

    A line is shared when more than ``most_documents`` different texts of its host hold it,
    however large the host is. ``kept`` is false for documents of fewer than ten words, with
    over a fifth of their words in repeated windows, or with more than ``most_removed`` of
    their words in shared lines. Documents without a host form one host. Equal texts count
    once, so copies do not condemn their original. ``shared_lines`` are the hashes of a
    document's shared lines, for :func:`without_lines` to remove.
    """
    described = describe(docs, keep, host)
    texts = described.groupBy("host", "text_hash").agg(F.min("number").alias("number"))
    singles = described.join(texts.select("number"), "number", "left_semi")
    shared = (
        singles.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > most_documents)
        .select(F.xxhash64("host", "line").alias("key"))
    )
    lines = described.select("number", "host", F.explode("lines").alias("x"))
    lines = lines.select("number", F.xxhash64("host", "x.line").alias("key"), "x.line", "x.words")
    removed = lines.join(shared.distinct(), "key", "left_semi").groupBy("number")
    removed = removed.agg(F.sum("words").alias("n_shared_words"), F.collect_set("line").alias("shared_lines"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    shared_words = F.coalesce("n_shared_words", F.lit(0))
    return described.join(removed, "number", "left").select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (shared_words <= most_removed * F.col("n_words"))).alias("kept"),
        shared_words.alias("n_shared_words"),
        F.coalesce("shared_lines", F.array().cast("array<bigint>")).alias("shared_lines"),
    )


def clean(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that stay, with shared lines removed from their ``text``; see :func:`judge`."""
    kept = judge(docs, docs.columns, host, **limits).where("kept")
    text = without_lines(F.col("row.text"), F.col("shared_lines"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it stays in the training set."""
    found = judge(table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("row.doc_id", *[c for c in found.columns if c not in ("row", "shared_lines")])
