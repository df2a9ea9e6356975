"""Fixity audit of web archives by hash trees.

Each replica of a set of archives gets a tree of digests: records, byte ranges
of an archive in order, wider ranges, archives, groups of archives and a root.
Two replicas are equal if their roots are. If not, only branches that differ
are followed down, to the records that are damaged, missing or extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, scratch_path

# Bytes of an archive in a leaf range, and leaf ranges in a wider one.
RANGE_BYTES, RANGES = 64 << 10, 32
# Depth of the records below the root.
RECORDS = 5


def archive_record(url: Column, payload: Column) -> Column:
    """A page as a WARC resource record: its header, the payload and two line ends."""
    payload = F.coalesce(payload, F.lit(""))
    return F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"),
                    F.lit("\r\n\r\n"), payload, F.lit("\r\n\r\n"))


def record_digest(record: Column) -> Column:
    return F.sha2(record.cast("binary"), 256)


def hash_tree(records: DataFrame) -> DataFrame:
    """The tree of a replica, from one row for each record: ``archive``, its
    ``start`` in bytes and its ``digest``. Null archives and starts count as ""
    and 0, and records that share a start are hashed together.

    Nodes have depth (0 is the root), path, parent and digest. A path has a part
    for each level: group of archives, archive, wider range, range and record.
    A node's digest covers the paths and digests below it in order, so no task
    holds more than one node's children. Levels are written to the shared folder
    as they are made.
    """
    spark = records.sparkSession
    archive, start = F.coalesce("archive", F.lit("")), F.coalesce("start", F.lit(0)).cast("long")
    number = lambda n: F.lpad(n.cast("string"), 16, "0")
    parts = [F.substring(F.md5(archive), 1, 3), F.md5(archive), number(F.floor(start / (RANGE_BYTES * RANGES))),
             number(F.floor(start / RANGE_BYTES)), number(start)]
    level = records.select(F.concat_ws("/", *parts).alias("path"), F.coalesce("digest", F.lit("")).alias("digest"),
                           archive.alias("archive"), start.alias("start"))
    level = level.groupBy("path", "archive", "start").agg(digest_of(F.col("digest")))
    folder = scratch_path(spark, "hash-tree")
    for depth in range(RECORDS, -1, -1):
        parent = F.substring_index("path", "/", depth - 1) if depth else F.lit(None)
        nodes = level.select("path", parent.cast("string").alias("parent"), "digest", "archive", "start")
        nodes.write.parquet(f"{folder}/depth={depth}")
        below = spark.read.parquet(f"{folder}/depth={depth}")
        level = below.groupBy(F.col("parent").alias("path")).agg(digest_of(F.concat_ws(":", "path", "digest")))
        level = level.withColumns({"archive": F.lit(None).cast("string"), "start": F.lit(None).cast("long")})
    return spark.read.parquet(folder)


def digest_of(values: Column) -> Column:
    """A digest of a group's values in order."""
    return F.sha2(F.array_join(F.array_sort(F.collect_list(values)), "\n"), 256).alias("digest")


def compare_trees(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """The records in which two replicas differ: archive, start, their digests and
    ``state``, which is damaged, missing (only ours has it) or extra. Equal trees
    and empty ones give no rows."""
    ensure_checkpoint_dir(ours.sparkSession)
    differing = None
    for depth in range(RECORDS + 1):
        sides = [tree.where(F.col("depth") == depth) for tree in (ours, theirs)]
        if differing is not None:
            sides = [side.join(differing, "parent", "left_semi") for side in sides]
        a, b = (side.select("path", "archive", "start", F.col("digest").alias(name))
                for side, name in zip(sides, ("digest", "other_digest")))
        both = a.join(b.withColumnsRenamed({"archive": "other_archive", "start": "other_start"}), "path", "full")
        found = both.where(~F.col("digest").eqNullSafe(F.col("other_digest"))).checkpoint()
        differing = found.select(F.col("path").alias("parent"))
    state = (F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra")
             .otherwise("damaged"))
    return found.select(F.coalesce("archive", "other_archive").alias("archive"),
                        F.coalesce("start", "other_start").alias("start"), state.alias("state"), "digest", "other_digest")
