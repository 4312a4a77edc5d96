"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two sets that are similar enough share a token among the first few of each,
under any one order of all tokens.  Candidates must share one in a hashed order
and again in the order of how many sets hold each token.  Two more hashed orders
are tried on the pairs that are left, before any whole set is fetched.

Groups of copies are never spelled out as pairs.  Equal sets count as one.  Of
the others that share a token, each is first compared with its neighbours, and
only pairs that these links leave in different components are compared as well.
So no link between components is lost, while a group of thousands costs a few
comparisons for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtrace.llm.components import components
from roomtrace.llm.tables import parted, saved
from roomtrace.llm.text import Texts, frugal, mixed, slices

#: Words of a shingle, and the least similarity in percent.
WORDS, PERCENT = 5, 75
#: Orders of the tokens that a pair must pass.
ORDERS = 3
#: In the first order, similar sets share one token more for each SPARE tokens of
#: the smaller one, as that many more are looked at.  A shared passage is too short.
SPARE = 8
#: 64-bit words of the bitmap that stands for a set until whole sets are compared.
BITMAP_WORDS = 16
BITMAP = [f"bits_{i}" for i in range(BITMAP_WORDS)]
#: Words of the finer bitmap, which only pairs that pass the first one are tested with.
FINE_WORDS = 64
#: Tokens of a node by which a pair is told apart from its repeats.
HEADS = 8
#: A task reports shingles that it sees in so many documents of about CHUNK
#: shingles; of those, this many are ordered last.  Both only shape the order.
LEAST_SEEN, CHUNK, FREQUENT = 8, 4_000_000, 100_000


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and the text's number, ordered by both.

    A text of fewer words has all of them as one shingle, an empty one none.
    """
    texts = Texts(column, lower=True)
    starts, ends, firsts = texts.words()
    words = np.diff(firsts)
    count = np.where(words > 0, np.maximum(1, words - WORDS + 1), 0)
    owner = np.repeat(np.arange(len(words)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(firsts[:-1], count)
    hashes = np.append(texts.hashes(starts, ends), np.zeros(WORDS, np.uint64))
    value = np.zeros(len(at), np.uint64)
    for i in range(WORDS):
        value = mixed(value ^ np.where(at + i < firsts[owner + 1], hashes[at + i], np.uint64(0)), i)
    ends = np.cumsum(count)
    for start, end in zip(ends - count, ends):
        value[start:end].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], owner[new]


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles of all texts, the rarest of them first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            value = np.sort(np.concatenate([np.zeros(0, np.uint64), *held]))
            often = np.unique(value[LEAST_SEEN - 1:][value[LEAST_SEEN - 1:] == value[:len(value) - LEAST_SEEN + 1]])
            n = np.searchsorted(value, often, "right") - np.searchsorted(value, often)
            return pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(n)], ["token", "n"])

        held, size = [], 0
        for batch in batches:
            for start, end in slices(batch["text"]):
                held.append(shingles(batch["text"][start:end])[0])
                size += len(held[-1])
                if size > CHUNK:
                    yield report()
                    held, size = [], 0
        yield report()

    found = (docs.select("text").mapInArrow(frugal(count), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas())
    return found["token"].to_numpy(np.int64)[::-1].view(np.uint64).copy()


def _first_tokens(value: np.ndarray, size: np.ndarray, rank: np.ndarray, order: int) -> pa.Array:
    """For each text its first tokens under one order, of which a similar text must share some."""
    key = np.where(rank > 0, np.uint64(1 << 63) + rank.astype(np.uint64),
                   (value if order == 0 else mixed(value, order)) >> np.uint64(1))
    needed = np.where(size > 0, size - -(-PERCENT * size // 100) + 1 + (size // SPARE if order == 0 else 0), 0)
    needed, ends = np.minimum(needed, size), np.cumsum(size)
    taken = [value[a:b][np.argsort(key[a:b])[:n]] for a, b, n in zip(ends - size, ends, needed)]
    offsets = np.concatenate([[0], np.cumsum(needed)]).astype(np.int32)
    taken = np.concatenate([np.zeros(0, np.uint64), *taken])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(taken.view(np.int64)))


def _sketches(value: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """Four numbers for each text: of its least hashes in 64 ranges, four bits each."""
    bucket = owner * 64 + (value >> np.uint64(58)).astype(np.int64)
    least = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = np.zeros(texts * 64, np.uint64)
    parts[bucket[least]] = value[least] & np.uint64(15)
    packed = np.bitwise_or.reduce(parts.reshape(-1, 16) << np.arange(0, 64, 4, dtype=np.uint64), axis=1)
    return pa.ListArray.from_arrays(np.arange(texts + 1, dtype=np.int32) * 4, pa.array(packed.view(np.int64)))


def _ranks(value: np.ndarray, frequent: np.ndarray, sorting: np.ndarray) -> np.ndarray:
    """0 for ordinary tokens, else the place in ``frequent`` from 1 on."""
    if not len(frequent):
        return np.zeros(len(value), np.int64)
    at = np.searchsorted(frequent, value, sorter=sorting).clip(0, len(frequent) - 1)
    return np.where(frequent[sorting[at]] == value, sorting[at] + 1, 0)


def fingerprints(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the set, and its first tokens in the first order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorting = np.argsort(frequent)
        for batch in batches:
            for start, end in slices(batch["text"]):
                value, owner = shingles(batch["text"][start:end])
                size = np.bincount(owner, minlength=end - start)
                firsts = np.concatenate([[0], np.cumsum(size)])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(value, s))]) for s in (101, 102)]
                both = [pa.array((s[firsts[1:]] - s[firsts[:-1]]).view(np.int64)) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array(size), *both,
                     _first_tokens(value, size, _ranks(value, frequent, sorting), 0)],
                    ["doc_id", "n_shingles", "print_a", "print_b", "first"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        frugal(read), "doc_id long, n_shingles long, print_a long, print_b long, first array<long>")


def shingle_sets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``node``, ``size``, bitmaps and sketch of the set, the whole set and its first tokens in all later orders."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorting = np.argsort(frequent)
        for batch in batches:
            for start, end in slices(batch["text"]):
                value, owner = shingles(batch["text"][start:end])
                size = np.bincount(owner, minlength=end - start)
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                rank = _ranks(value, frequent, sorting)
                bits = np.zeros((end - start, 64 * FINE_WORDS), bool)
                bits[owner, value % np.uint64(64 * FINE_WORDS)] = True
                fine = np.packbits(bits, axis=1).view(np.int64)
                folded = bits.reshape(end - start, FINE_WORDS // BITMAP_WORDS, 64 * BITMAP_WORDS).any(axis=1)
                bitmap = np.packbits(folded, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"][start:end], pa.array(size), *(pa.array(bitmap[:, i]) for i in range(BITMAP_WORDS)),
                     pa.ListArray.from_arrays(np.arange(end - start + 1, dtype=np.int32) * FINE_WORDS, pa.array(fine.ravel())),
                     _sketches(value, owner, end - start), pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64))),
                     *(_first_tokens(value, size, rank, order) for order in range(1, ORDERS))],
                    ["node", "size", *BITMAP, "fine", "sketch", "tokens", *(f"first_{order}" for order in range(1, ORDERS))])

    bitmap = "".join(f", {bits} long" for bits in BITMAP)
    firsts = "".join(f", first_{order} array<long>" for order in range(1, ORDERS))
    return docs.select(F.col("doc_id").cast("long").alias("node"), "text").mapInArrow(
        frugal(read), f"node long, size long{bitmap}, fine array<long>, sketch array<long>, tokens array<long>{firsts}")


def _differing(a: str, b: str) -> F.Column:
    """Bits that only one of two sets, in columns of ``a`` and ``b``, has in its bitmap."""
    return sum((F.bit_count(F.col(f"{a}.bits_{i}").bitwiseXOR(F.col(f"{b}.bits_{i}")))
                for i in range(1, BITMAP_WORDS)),
               F.bit_count(F.col(f"{a}.bits_0").bitwiseXOR(F.col(f"{b}.bits_0"))))


def _differing_finely(a: str, b: str) -> F.Column:
    """The same for the finer bitmaps, in which fewer tokens share a bit."""
    words = F.zip_with(f"{a}.fine", f"{b}.fine", lambda one, other: F.bit_count(one.bitwiseXOR(other)))
    return F.aggregate(words, F.lit(0), lambda total, bits: total + bits)


def _may_be_similar(a: str, b: str, differing: F.Column) -> F.Column:
    """Whether so many differing bits leave room for enough common tokens.

    Each bit that only one of them has stands for a token that only one set has.
    """
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with structs ``x`` and ``y`` of these columns of either set."""
    for node, struct in (("a", "x"), ("b", "y")):
        pairs = pairs.join(sets.select(F.col("node").alias(node), F.struct(*columns).alias(struct)), node)
    return pairs


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Bitmaps rule out most of them exactly, then the first tokens in each later
    order; whole sets are fetched for the rest only.
    """
    for columns, differing in ((BITMAP, _differing), (["fine"], _differing_finely)):
        possible = _with_sets(pairs, sets, "size", *columns).where(_may_be_similar("x", "y", differing("x", "y")))
        pairs = saved(possible.select("a", "b"), "possible-pairs")
    for order in range(1, ORDERS):
        first = f"first_{order}"
        pairs = _with_sets(pairs, _of_pairs(sets, pairs), first).where(F.arrays_overlap(f"x.{first}", f"y.{first}"))
        pairs = saved(pairs.select("a", "b"), f"pairs-in-order-{order}")
    common = F.size(F.array_intersect("x.tokens", "y.tokens"))
    enough = (100 + PERCENT) * common >= PERCENT * (F.size("x.tokens") + F.size("y.tokens"))
    return _with_sets(pairs, _of_pairs(sets, pairs), "tokens").where(enough).select("a", "b")


def _of_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    return sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")


def _pair(one: F.Column, other: F.Column) -> list[F.Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _similar_size(one: F.Column, other: F.Column) -> F.Column:
    return 100 * F.least(one, other) >= PERCENT * F.greatest(one, other)


def shared_tokens(first: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows of ``node``, ``size`` and ``token``; similar sets have one of these tokens in common.

    ``first`` has each node's first tokens, of which it shares some number with any
    similar set.  So the node can do without one fewer than that, and does without
    those that most nodes hold.  Tokens of one node lead nowhere.

    Tokens that the same nodes hold, such as all shingles of a common passage, lead
    to the same pairs, so they count as one, named by a hash of these nodes.  Should
    two such hashes be equal, their nodes are only compared with more others.
    """
    held = F.count("*").over(Window.partitionBy("token"))
    spared = F.floor(F.ceil(F.col("size") * PERCENT / 100) / SPARE).cast("int")
    nodes = (first.withColumn("holders", held).where("holders > 1")
             .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("held"))
             .join(sizes, "node").where(F.size("held") > spared))
    rarest = F.slice("held", F.lit(1), F.size("held") - spared)
    # Sums, as a repeated row would cancel itself out in a bit_xor.
    by_token = Window.partitionBy("token")
    same_nodes = F.xxhash64(F.sum(F.hash("node")).over(by_token),
                            F.sum(F.shiftright(F.xxhash64("node"), 32)).over(by_token))
    return (nodes.select("node", "size", F.explode(rarest["token"]).alias("token"))
            .withColumns({"holders": held, "nodes": same_nodes}).where("holders > 1")
            .select("node", "size", F.col("nodes").alias("token")).distinct())


def neighbour_pairs(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Each node with the one before it, among those that share a token.

    They are in order of a part of their sketches that the token chooses, so
    similar sets stand side by side, and others for every token.
    """
    part, turn = F.get("sketch", F.pmod("token", F.lit(4)).cast("int")), 4 * F.pmod(F.hash("token"), F.lit(16))
    place = F.call_function("shiftleft", part, turn).bitwiseOR(
        F.call_function("shiftrightunsigned", part, F.pmod(-turn, F.lit(64))))
    by_place = Window.partitionBy("token").orderBy("place", "node")
    rows = (shared.join(sets.select("node", "sketch"), "node").select("node", "size", "token", place.alias("place"))
            .select("node", "size", F.lag(F.struct("node", "size")).over(by_place).alias("other")))
    return (rows.where((F.col("node") != F.col("other.node")) & _similar_size(F.col("size"), F.col("other.size")))
            .select(*_pair(F.col("node"), F.col("other.node"))).distinct())


def separate_pairs(shared: DataFrame, sets: DataFrame, component: DataFrame) -> DataFrame:
    """Pairs in different components that share a token and have bitmaps of similar sets.

    Dissimilar members of a large group share many tokens, so bitmaps rule them
    out where they meet, before a row for each shared token is shuffled.

    For every token, the members of its largest component are paired with the
    others, and those among themselves, so each pair comes once for each token.
    Members of a family share many tokens.  So each node carries the few of its
    tokens that most nodes hold, and a pair that has some of them in common comes
    with the smallest of these only.
    """
    rows = (shared.join(component, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    largest = (rows.groupBy("token", "component").count()
               .groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                     F.count("*").alias("components"), F.sum("count").alias("holders"))
               .where("components > 1").select("token", "largest", "holders"))
    rows = saved(rows.join(largest, "token"), "separate")
    most_held = F.slice(F.sort_array(F.collect_set(F.struct("holders", "token")), asc=False), 1, HEADS)["token"]
    nodes = rows.groupBy("node").agg(most_held.alias("heads")).join(sets.select("node", *BITMAP), "node")
    rows = rows.drop("holders").join(nodes, "node")
    x, y = rows.alias("x"), rows.where("component <> largest").alias("y")
    once = (F.col("x.component") == F.col("x.largest")) | (F.col("x.node") < F.col("y.node"))
    common = F.array_min(F.array_intersect("x.heads", "y.heads"))
    return (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component"))
                   & once & _similar_size(F.col("x.size"), F.col("y.size"))
                   & _may_be_similar("x", "y", _differing("x", "y"))
                   & (F.coalesce(common, F.col("x.token")) == F.col("x.token")))
            .select(*_pair(F.col("x.node"), F.col("y.node"))).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Null and empty texts have no shingles and are linked with nothing.  Rows
    that share an id are one document.  A row without an id has the component
    of documents with the same set, or null.
    """
    frequent = frequent_shingles(docs)
    prints = saved(fingerprints(docs, frequent), "fingerprints")
    of_set = ["n_shingles", "print_a", "print_b"]
    groups = saved(prints.where("n_shingles > 0").groupBy(*of_set)
                   .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "equal-sets")
    others = saved(prints.join(groups.where("copies > 1"), of_set).where("doc_id <> node")
                   .select("doc_id").distinct(), "equal-copies")
    alone = prints.where("n_shingles > 0 and doc_id is not null").join(others, "doc_id", "left_anti")
    tokens = alone.select(F.col("doc_id").alias("node"), F.explode("first").alias("token"))
    sizes = groups.select("node", F.col("n_shingles").alias("size"))
    shared = saved(shared_tokens(tokens, sizes), "shared-tokens")
    sets = saved(shingle_sets(docs.join(saved(shared.select(F.col("node").alias("doc_id")).distinct(), "candidates"),
                                        "doc_id", "left_semi"), frequent), "shingle-sets")
    first = components(similar(neighbour_pairs(shared, sets), sets))
    label = lambda side: first.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
    later = similar(separate_pairs(shared, sets, first), sets)
    second = components(later.join(label("a"), "a", "left").join(label("b"), "b", "left")
                        .select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b")))
    second = second.select(F.col("component").alias("final"), F.col("node").alias("component"))
    nodes = (groups.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .join(second, "component", "left")
             .select(*of_set, F.coalesce("final", "component").alias("component_id")))
    return (prints.select("doc_id", *of_set).join(nodes, of_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each component only; rows without an id stay."""
    dropped = saved(near_duplicates(docs.select("doc_id", "text")).where("doc_id <> component_id")
                    .select("doc_id").distinct(), "near-duplicates")
    stay, others = parted(docs, "doc_id", dropped)
    return stay.unionByName(others.join(dropped, "doc_id", "left_anti").select(*docs.columns))
