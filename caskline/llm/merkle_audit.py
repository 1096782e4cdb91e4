"""Fixity audit of archived web records with Merkle trees.

Pages are archived as WARC response records, packed one after another into archives.
The leaves of an archive's tree are the digests of its records; a node above them
covers a fixed range of offsets and hashes the digests of its children in order, up to
one root for the archive. Two replicas with equal roots are equal. Where roots differ,
only the branches that differ are followed down, level by level, to the damaged records.

Records are digested where they are read; only digests are shuffled.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.sources.workspace import new_workspace

RANGE_BITS = (16, 21, 26)       # offsets covered by a node of each level: 64 KB, 2 MB, 64 MB; then the root
ARCHIVE_PAGES = 1000            # page ids in an archive

_WARC_HEAD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: %s\r\nWARC-Record-ID: <urn:page:%s>\r\n" \
             "Content-Type: text/html\r\nContent-Length: %d\r\n\r\n"


def warc_record(page_id: Column | str, url: Column | str, html: Column | str) -> Column:
    """The bytes of a WARC response record; a null field is written as an empty one."""
    filled = [F.coalesce(F.col(x) if isinstance(x, str) else x, F.lit("")) for x in (url, html)]
    head = F.format_string(_WARC_HEAD, filled[0], F.coalesce(F.col(page_id).cast("string") if isinstance(page_id, str)
                                                            else page_id.cast("string"), F.lit("")), F.octet_length(filled[1]))
    return F.encode(F.concat(head, filled[1], F.lit("\r\n\r\n")), "UTF-8")


def archive_index(pages: DataFrame) -> DataFrame:
    """(archive, offset, length, digest, page_id, url): the records of ``pages`` as packed into archives.

    An archive takes ARCHIVE_PAGES consecutive page ids, in order; pages without an id
    are spread over archives with negative numbers. Repeated pages are records of their own.
    """
    records = pages.select("page_id", "url", warc_record("page_id", "url", "html").alias("record")).select(
        F.coalesce(F.floor(F.col("page_id") / ARCHIVE_PAGES), -1 - F.pmod(F.xxhash64("url", "record"), F.lit(1 << 20)))
        .alias("archive"), F.octet_length("record").cast("long").alias("length"),
        F.sha2("record", 256).alias("digest"), "page_id", "url")
    before = Window.partitionBy("archive").orderBy("page_id", "url", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def merkle_levels(index: DataFrame, path: str) -> list[DataFrame]:
    """The tree of every archive of ``index`` (archive, offset, digest), stored under ``path``.

    Level 0 are the records and the last level the roots. Each has (archive, node,
    digest), the node being the offset divided by the range of its level.
    """
    spark = index.sparkSession
    index.select(F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"), F.col("offset").alias("node"),
                 "digest").write.parquet(f"{path}/0")
    levels = [spark.read.parquet(f"{path}/0")]
    for level, (covered, bits) in enumerate(pairwise((0, *RANGE_BITS, 63)), 1):
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))
        (levels[-1].groupBy("archive", F.shiftright("node", bits - covered).alias("node"))
         .agg(F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"], c["digest"])), ","), 256).alias("digest"))
         .write.parquet(f"{path}/{level}"))
        levels.append(spark.read.parquet(f"{path}/{level}"))
    return levels


def damaged_records(kept: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, offset, status) of the records in which two replicas differ.

    Both are frames of (archive, offset, digest), as from ``archive_index`` or from
    digesting the records that a replica holds at these offsets. The status is
    "changed", "missing" (not in the replica) or "extra" (only there). Several records at
    one offset, as after a repeated row, are compared together.
    """
    path = new_workspace(kept.sparkSession, "merkle-trees")

    def merged(index: DataFrame) -> DataFrame:
        return index.groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_list("digest")), "+").alias("digest"))

    ours, theirs = (merkle_levels(merged(index), f"{path}/{name}") for name, index in (("kept", kept), ("replica", replica)))
    suspects, shifts = None, [above - bits for bits, above in pairwise((0, *RANGE_BITS, 63))]
    for level in reversed(range(len(ours))):
        a, b = (side[level].alias(name) for side, name in ((ours, "a"), (theirs, "b")))
        if suspects is not None:        # only children of nodes that differ
            parents = suspects.select("archive", F.col("node").alias("parent"))
            a, b = (side[level].withColumn("parent", F.shiftright("node", shifts[level]))
                    .join(parents, ["archive", "parent"], "left_semi").alias(name)
                    for side, name in ((ours, "a"), (theirs, "b")))
        suspects = (a.join(b, (F.col("a.archive") == F.col("b.archive")) & (F.col("a.node") == F.col("b.node")), "full")
                    .where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
                    .select(F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.node", "b.node").alias("node"),
                            F.when(F.col("a.digest").isNull(), "extra").when(F.col("b.digest").isNull(), "missing")
                            .otherwise("changed").alias("status")))
        suspects.write.parquet(f"{path}/differing/{level}")
        suspects = kept.sparkSession.read.parquet(f"{path}/differing/{level}")
    return suspects.select(F.when(F.col("archive") != "", F.col("archive")).cast("long").alias("archive"),
                           F.col("node").alias("offset"), "status")
