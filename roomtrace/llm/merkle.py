"""Merkle manifest of a dataset: one digest for all, and a proof for each document.

Documents are the leaves, by ``doc_id`` within their group.  Two neighbours
become one node, level by level, until one is left for each group; the groups'
nodes, by group, become the root in the same way.  Whoever has a document and
its proof can check it against the root without the rest of the dataset.

A leaf's place is its rank among the ids of its group.  That comes from bitmaps:
each group has one for every 32,768 ids with a count of the ids before it, and
the bits before a document's own give the rest.  So leaves are never sorted.
Places then fall into arrays of 1,024 slots, each of which climbs ten levels by
itself, and the arrays' tops are the leaves of the next, far smaller step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtrace.llm.tables import saved
from roomtrace.operators.ordered import running_totals

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Levels that one array of slots climbs, and bits of an id within a bitmap.
LEVELS = 10
_BITS = 15


def _written(field: str) -> Column:
    text = F.col(field).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(fields: Sequence[str] = FIELDS) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    return F.sha2(F.concat(*[_written(field) for field in fields]), 256)


def _group_key(group: str) -> Column:
    """The group as text that is never null and sorts as groups do, null first."""
    return F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))


def _bits_before(bitmap: Column, bit: Column) -> Column:
    """How many bits of ``bitmap`` are set before number ``bit``."""
    whole = (bit / 8).cast("int")
    own = F.conv(F.hex(F.substring(bitmap, whole + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit((1 << i) - 1) for i in range(8)]), (bit % 8).cast("int") + 1)
    return F.bitmap_count(F.substring(bitmap, F.lit(1), whole)) + F.bit_count(own.bitwiseAND(mask))


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (key, doc_id, node) with ``rank`` in their key from 0, and ``size``, the ids of the key."""
    leaves = leaves.withColumns({"chunk": F.shiftright("doc_id", _BITS),
                                 "bit": F.col("doc_id").bitwiseAND(F.lit((1 << _BITS) - 1))})
    bitmaps = (leaves.groupBy("key", "chunk").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
               .withColumn("n", F.bitmap_count("bitmap")))
    directory = saved(running_totals(bitmaps, ["key"], ["chunk"], {"through": F.col("n")}), "id-bitmaps")
    sizes = directory.groupBy("key").agg(F.sum("n").alias("size"))
    found = leaves.join(directory, ["key", "chunk"]).withColumn(
        "rank", F.col("through") - F.col("n") + _bits_before(F.col("bitmap"), F.col("bit")))
    return found.select("key", "doc_id", "node", "rank").join(sizes, "key")


def _parents(nodes: Column) -> Column:
    """The next level of an array of nodes: digests of two neighbours, or of a last one alone."""
    return F.transform(F.filter(nodes, lambda _, i: i % 2 == 0), lambda node, i: F.sha2(
        F.concat(node, F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _with_levels(slots: DataFrame) -> DataFrame:
    """Add each level of the arrays, ``level0`` to ``level10``, and ``top``.

    A key that is down to one node climbs no further: from there on, levels are null.
    """
    slots = slots.withColumn("level0", F.col("slots.node"))
    for k in range(LEVELS):
        slots = slots.withColumn(f"level{k + 1}", F.when(F.col("size") > (1 << k), _parents(F.col(f"level{k}"))))
    levels = [F.col(f"level{k}") for k in reversed(range(LEVELS + 1))]
    return slots.withColumn("top", F.get(F.coalesce(*levels), 0))


def proven(nodes: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``node``, ``top`` and ``proof`` from key, doc_id, node, rank and size.

    ``top`` is the last node of the key.  ``proof`` has, for each level, the
    neighbour (null if there is none) and whether it stands before.  Of nodes with
    one rank, which have one id, the smallest stands for all.
    """
    slots = saved(nodes.groupBy("key", "rank").agg(F.min("node").alias("node"), F.first("doc_id").alias("doc_id"),
                                                   F.first("size").alias("size"))
                  .groupBy("key", F.shiftright("rank", LEVELS).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("rank", "doc_id", "node"))).alias("slots"),
                       F.max("size").alias("size")), "slots")
    levels = _with_levels(slots)
    if (slots.agg(F.max("size")).first()[0] or 0) > 1 << LEVELS:
        tops = levels.select("key", F.lit(None).cast("long").alias("doc_id"), F.col("top").alias("node"),
                             F.col("block").alias("rank"), F.ceil(F.col("size") / (1 << LEVELS)).alias("size"))
        above = proven(tops).select("key", F.col("rank").alias("block"), F.col("top").alias("last"),
                                    F.col("proof").alias("rest"))
        levels = levels.join(above, ["key", "block"])
    else:
        levels = levels.withColumns({"last": F.col("top"), "rest": F.array().cast(PROOF)})
    slot = F.col("slot")
    steps = F.array(*[F.when(F.col(f"level{k + 1}").isNotNull(), F.struct(
        (F.shiftright(slot, k) % 2 == 1).alias("before"),
        F.get(f"level{k}", F.shiftright(slot, k).bitwiseXOR(F.lit(1))).alias("node"))) for k in range(LEVELS)])
    return (levels.select("*", F.posexplode("slots").alias("slot", "own"))
            .select("key", "own.doc_id", "own.node", "own.rank", F.col("last").alias("top"),
                    F.concat(F.array_compact(steps), "rest").cast(PROOF).alias("proof")))


PROOF = "array<struct<before:boolean,node:string>>"


def manifest(docs: DataFrame, group: str = "lang", fields: Sequence[str] = FIELDS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` (its group's last node), ``root`` and ``proof``.

    Null groups are one group, the first.  Rows without an id have no place and
    are left out; rows of one group that share an id take one place, for which
    the smallest of their digests stands.  No rows give no rows.
    """
    leaves = docs.where(F.col("doc_id").isNotNull()).select(
        _group_key(group).alias("key"), F.col("doc_id").cast("long"), leaf(fields).alias("node"))
    below = saved(proven(ranked(saved(leaves, "leaves"))), "group-proofs")
    one = below.groupBy("key").agg(F.first("top").alias("node")).withColumn("all", F.lit(0))
    places = saved(running_totals(one, ["all"], ["key"], {"rank": F.lit(1).cast("long")}), "group-places")
    groups = places.select(F.lit("").alias("key"), F.lit(None).cast("long").alias("doc_id"), "node",
                           (F.col("rank") - 1).alias("rank"), F.lit(places.count()).cast("long").alias("size"))
    above = (proven(groups).select((F.col("rank") + 1).alias("rank"), F.col("top").alias("root"),
                                   F.col("proof").alias("rest"))
             .join(places.select("key", "rank"), "rank"))
    return below.join(above, "key").select("doc_id", F.col("node").alias("leaf"), F.col("top").alias("subroot"),
                                           "root", F.concat("proof", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.when(step["node"].isNull(), node).when(step["before"], F.concat(step["node"], node))
        .otherwise(F.concat(node, step["node"])), 256))


def verified(proofs: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """``proofs`` with ``folded_root`` from the rows of ``docs`` as they are now, and ``verified``.

    A document that is no longer there has a null root and is not verified.
    """
    now = docs.select(F.col("doc_id").cast("long"), leaf(fields).alias("_now"))
    return (proofs.join(now, "doc_id", "left").withColumn("folded_root", folded(F.col("_now"), F.col("proof")))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_now"))
