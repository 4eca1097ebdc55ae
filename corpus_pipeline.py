"""From raw documents to packed training sequences.

The stages run in order, each on all documents that the one before kept: documents without
a recognisable language go, one document of each near-duplicate group stays, documents that
share passages with the benchmark go, personal data is replaced by its kind, and what is left
is packed into sequences. Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import stored, table, tokenizer_file
from recordmill.llm.decontamination import match_benchmark
from recordmill.llm.expressions import let
from recordmill.llm.language import fit, identify, public_pieces
from recordmill.llm.near_duplicates import group_near_duplicates
from recordmill.llm.packing import pack, tokenise
from recordmill.llm.privacy import find_personal_data, sanitised

SEQUENCE_TOKENS = 2048


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages; texts without letters go."""
    model = fit(docs, public_pieces(tokenizer_file("piece_bpe_32k.model")))
    return identify(docs, model, docs.columns).where("lang_pred != 'und'").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return group_near_duplicates(docs, docs.columns).where("first").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with a benchmark item."""
    found = match_benchmark(docs, table(spark, tables_dir, "benchmark"), docs.columns)
    return found.where(F.size("hits") == 0).select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced by their kind."""
    found = find_personal_data(docs, docs.columns)
    clean = F.when(F.size("spans") > 0, sanitised(F.col("text"), F.col("spans"))).otherwise(F.col("row.text"))
    found = found.select("row", let(clean, lambda t: F.struct(t.alias("text"), F.length(t).cast("long").alias("n_chars"))).alias("new"))
    return found.select(*[F.col("new" if c in ("text", "n_chars") else "row")[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    pieces = tokenise(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, ["doc_id"])
    return pack(pieces.select("row.doc_id", "piece", "start", "length", "ids_crc32"), SEQUENCE_TOKENS)


STAGES = [
    ("language ID", keep_recognised_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents table below ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
