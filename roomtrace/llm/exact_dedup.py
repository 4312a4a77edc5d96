"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are equal when they are the same after each run of white space is
replaced by one space.  Documents are grouped by the length of that text and,
within a length, by a hash of its beginning.  Only for documents that still share
a group is the full content read and hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.llm.tables import parted, saved

#: Characters of a text whose hash splits the groups of equal length.
PREFIX_CHARS = 128


def normalised(text: str) -> F.Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: str) -> F.Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(F.encode(normalised(text), "UTF-8"), 256)


def possible_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """``text_sha256``, ``doc_id`` and their number of rows ``n``, for texts that share length and beginning."""
    sketched = (docs.select("doc_id", "text", normalised("text").alias("content"))
                .select("doc_id", "text", F.length("content").alias("chars"),
                        F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix")))
    sketch = saved(sketched.select("chars", "prefix"), "dedup-sketch")
    # Counted by both at once: many documents may have one length.
    shared = sketch.groupBy("chars", "prefix").count().where("count > 1").select("chars", "prefix")
    survivors = sketched.join(saved(shared, "dedup-shared"), ["chars", "prefix"], "left_semi")
    return survivors.groupBy(content_hash("text").alias("text_sha256"), "doc_id").agg(F.count("*").alias("n"))


def equal_texts(copies: DataFrame) -> DataFrame:
    """Groups of two or more documents with equal texts among `possible_copies`, one row per group.

    Returns ``text_sha256``, ``keep_id`` (smallest ``doc_id``; null when none of
    the group has an id), ``group_size`` and ``keep_rows`` (rows that carry
    ``keep_id``: over 1 only where whole rows repeat or lack an id).  Null texts
    equal empty ones.  An empty table gives no groups.
    """
    return (copies.groupBy("text_sha256")
            .agg(F.min("doc_id").alias("keep_id"), F.sum("n").alias("group_size"),
                 F.coalesce(F.min_by("n", "doc_id"), F.sum("n")).alias("keep_rows"))
            .where("group_size > 1"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its group and whether it stays.

    Of equal texts the document with the smallest id stays; a document without
    an id stays only if none of its group has one.  Of rows that repeat the id
    as well, exactly one is marked ``kept``.
    """
    groups = saved(equal_texts(possible_copies(docs)), "dedup-groups")
    rows = (docs.select("doc_id", content_hash("text").alias("text_sha256"))
            .join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("first"),
                    F.coalesce("keep_rows", F.lit(1)).alias("keep_rows"), "text_sha256"))
    kept = F.col("first") | (F.col("group_size") == 1)
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    if groups.where("keep_rows > 1").isEmpty():
        return rows.withColumn("kept", kept).select(*columns)
    repeated = kept & (F.col("keep_rows") > 1)
    tally = (rows.where(repeated).groupBy("doc_id", "keep_id", "group_size", "text_sha256")
             .agg((F.count("*") - 1).alias("others")))
    return (rows.where(~repeated).withColumn("kept", kept).select(*columns)
            .unionByName(tally.withColumn("kept", F.lit(True)).select(*columns))
            .unionByName(tally.where("others > 0").withColumn("kept", F.lit(False))
                         .withColumn("other", F.explode(F.sequence(F.lit(1), F.col("others"))))
                         .select(*columns)))


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Only documents that may have to go are hashed again and joined with their group.
    """
    copies = saved(possible_copies(docs), "dedup-copies")
    groups = saved(equal_texts(copies), "dedup-groups")
    surplus = (copies.join(groups, "text_sha256")
               .where(~F.col("doc_id").eqNullSafe(F.col("keep_id")) | (F.col("keep_rows") > 1)).select("doc_id"))
    untouched, others = parted(docs, "doc_id", surplus)
    stay = (others.select(F.struct("*").alias("row"), content_hash("text").alias("text_sha256"))
            .join(groups, "text_sha256", "left")
            .where(F.col("keep_rows").isNull() | F.col("row.doc_id").eqNullSafe(F.col("keep_id"))))
    if not groups.where("keep_rows > 1").isEmpty():
        repeated = F.coalesce("keep_rows", F.lit(1)) > 1
        stay = stay.where(~repeated).unionByName(stay.where(repeated).dropDuplicates(["text_sha256"]))
    return untouched.unionByName(stay.select("row.*"))
