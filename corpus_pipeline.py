"""Preparing a corpus for training: clean, deduplicate, mix, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is stored
and read again as the next stage's documents. ``docs`` needs the columns doc_id, text,
lang and source. Any others, whatever their names, come through unchanged. An empty
table gives an empty one, and rows without a doc_id or with that of another row are
documents like all others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.llm.byte_pairs import BytePairs
from caskline.llm.line_repeats import drop_repeated_lines
from caskline.llm.near_copies import copy_classes
from caskline.llm.outlier_rules import judge, with_statistics
from caskline.llm.queries import VOCABULARY
from caskline.llm.source_mix import by_length, count_words, mix_sources
from caskline.sources.workspace import new_workspace


READ = ("doc_id", "text", "lang", "source")      # columns that the operators read


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but READ under names that no operator adds."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in READ})


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """``result`` with the columns of ``docs`` as they were named before ``_set_aside``."""
    return result.select(*(c if c in READ else F.col(f"_own_{c}").alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Texts of under 20 words go, null and empty ones among them. Equal rows share their fate.
    """
    path = new_workspace(spark, "document-statistics")
    with_statistics(_set_aside(docs)).write.parquet(path)
    return _restored(judge(spark.read.parquet(path)).where("kept"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars`` follows the text.

    The document with the largest doc_id keeps a shared line. A null text stays null.
    """
    kept = _restored(drop_repeated_lines(_set_aside(docs)), docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near copies.

    Rows are numbered first, so repeated rows and rows without a doc_id are copies like all
    others. Texts without words, null ones included, are copies of each other.
    """
    path = new_workspace(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    surplus = copy_classes(numbered.select(F.col("_row").alias("doc_id"), "text")).where("doc_id != class_id")
    return numbered.join(surplus.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice; longer ones more often."""
    mixed = mix_sources(_set_aside(docs), preference=by_length(count_words("text"))).where("copies > 0")
    return _restored(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; a null text has no tokens."""
    coder = BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = coder.encode(docs.select(*READ), decoded="decoded")
    whole = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                        whole.alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_source),
    ("byte pairs", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    path = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
