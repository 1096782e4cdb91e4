"""The corpus operators over a folder of tables, with production parameters.

Each function takes the session and the folder and returns one row per document,
query vector or damaged record.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.llm.byte_pairs import BytePairs
from caskline.llm.licence_digests import find_licences, known_digests
from caskline.llm.line_repeats import drop_repeated_lines
from caskline.llm.near_copies import copy_classes
from caskline.llm.outlier_rules import STATISTICS, judge, with_statistics
from caskline.llm.personal_data import KINDS, personal_data
from caskline.llm.phrases import collocations
from caskline.llm.quality_votes import fit_quality, quality_score
from caskline.llm.source_mix import by_length, count_words, mix_sources
from caskline.llm.threshold_search import largest_products
from caskline.llm.vector_codes import codebook_digest, compress_vectors
from caskline.llm.vector_trees import nearest_vectors
from caskline.sources.workspace import new_workspace

VOCABULARY = "byte_bpe_50k.tiktoken"        # in the folder that TOKENIZER_DIR names

GOOD_SCORE = 0.7                            # from which a document counts as good


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled rows outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = _table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out)
    model = fit_quality(docs, labelled)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def _vectors(spark: SparkSession, tables_dir: str, *others: str) -> DataFrame:
    return _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), *others)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _vectors(spark, tables_dir)
    return nearest_vectors(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def outlier_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    path = new_workspace(spark, "document-statistics")
    docs = with_statistics(_table(spark, tables_dir, "documents"))
    docs.select("doc_id", "lang", "source", *STATISTICS).write.parquet(path)
    return judge(spark.read.parquet(path)).select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return copy_classes(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that a mix by source weights takes, longer documents preferred."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), preference=by_length(count_words("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coder = BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = coder.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), ids="ids", decoded="decoded")
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = _table(spark, tables_dir, "documents").select("doc_id", personal_data("text").alias("found"))
    base = KINDS[:4]

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"],
                                                                        span["start"], span["end"])), ",")

    return found.select("doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base),
                        F.sha2(joined(of_kinds(*base)), 256).alias("base_sha256"), joined("found").alias("spans"))


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document before and after removing those that repeat across documents."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def licence_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and licence notices in the documents."""
    return find_licences(_table(spark, tables_dir, "documents"), known_digests(spark))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations(_table(spark, tables_dir, "documents"))


def largest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector, in sixty-fourths."""
    vectors = _vectors(spark, tables_dir)
    return largest_products(vectors, vectors.where(F.col("id") % 20 == 0), k=20, scale=64)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors, and how far they stray in all and for each label."""
    codes, codebooks = compress_vectors(_vectors(spark, tables_dir, "label"), scale=4096)
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, codes["label"].eqNullSafe(by_label["_label"]))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
