"""Mixing sources to target weights with hash thresholds.

Every document has a fixed hash.  A source takes the documents whose hash lies
under its threshold, so nothing is sorted.  The threshold is found from sums of
words by source and leading hash bits: the bucket in which the budget ends is
split by the next bits, and again, until it holds single documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtrace.llm.tables import saved

#: Weights of the sources in code-point order (null last), repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most a source may repeat.
SHARE_OF_WORDS, MAX_REPEATS = 1.5, 2
#: Hash bits that each histogram resolves, and histograms one after the other.
BITS, LEVELS = 12, 4


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _leading(bits: int) -> F.Column:
    return F.shiftrightunsigned("hash", 64 - bits)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   share: float = SHARE_OF_WORDS, most: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: its weight's part, ``most`` times its size at most.

    What a full source cannot take goes to the others by weight.  That is one
    common level of words per weight, which the largest of the running levels
    over the sources, the soonest full first, equals.  There is one slim row
    per source, so windows over all of them are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight.cast("double"))
            .withColumn("most", F.col("source_size") * most))
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
    weights_left = (F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return (rows.withColumn("level", left / weights_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mixing_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source how often all of it is taken, and the hash threshold for once more.

    ``sizes`` has ``source``, ``size`` and ``hash`` of every document.  Documents
    with the same hash (only rows repeated whole) fall on one side together.
    """
    plan = (targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(
                F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("room", F.col("target") - F.col("copies") * F.col("source_size"))
            .withColumn("bucket", F.lit(0).cast("long")))
    state = plan.select(F.col("source").alias("of"), "bucket", "room")
    running = Window.partitionBy("of").orderBy("bucket")
    for level in range(LEVELS):
        within = F.lit(True) if level == 0 else _leading(BITS * level) == F.col("bucket")
        state = (sizes.join(state, F.col("source").eqNullSafe(F.col("of")) & within)
                 .groupBy("of", "room", _leading(BITS * (level + 1)).alias("bucket"))
                 .agg(F.sum("size").alias("words"))
                 .withColumn("upto", F.sum("words").over(running))
                 .where(F.col("upto") > F.col("room"))
                 .groupBy("of").agg(F.min_by(F.struct(
                     "bucket", (F.col("room") - F.col("upto") + F.col("words")).alias("room"), "words"),
                     "bucket").alias("s"))
                 .select("of", "s.*"))
    nearer = (F.col("words") < 2 * F.col("room")).cast("long")
    ends = state.select("of", (F.col("bucket") + nearer).alias("threshold"))
    return (plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "copies",
                    F.coalesce("threshold", F.lit(0)).alias("threshold")))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words) and ``hash`` (fixed by id and text)."""
    return docs.withColumns({"size": word_count("text"), "hash": F.xxhash64("doc_id", "text")})


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows that have ``source`` and ``hash``, with their plan and ``times`` (copies in the mix)."""
    plan = plan.withColumnRenamed("source", "_of")
    times = F.col("copies") + (_leading(BITS * LEVELS) < F.col("threshold")).cast("long")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("times", times).drop("_of", "copies", "threshold"))


def mixture(docs: DataFrame) -> DataFrame:
    """Each document's size, its source's size and target, and the words taken from it.

    A document is taken whole, 0 to 2 times.  Null texts have size 0; null
    sources are one source.  An empty table gives no rows.
    """
    sizes = saved(measured(docs.select("doc_id", "text", "source"))
                  .select("doc_id", "source", "size", "hash"), "mixing-sizes")
    plan = saved(mixing_plan(sizes, source_targets(sizes)), "mixing-plan")
    return with_copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mix, columns unchanged; a document taken twice is there twice."""
    sizes = saved(measured(docs.select("doc_id", "text", "source")).select("source", "size", "hash"),
                  "mixing-sizes")
    plan = saved(mixing_plan(sizes, source_targets(sizes)), "mixing-plan").select(
        F.col("source").alias("_of"), "copies", "threshold")
    hashed = docs.select(F.struct(*docs.columns).alias("row"), "source",
                         F.xxhash64("doc_id", "text").alias("hash"))
    times = F.col("copies") + (_leading(BITS * LEVELS) < F.col("threshold")).cast("long")
    return (hashed.join(plan, F.col("source").eqNullSafe(F.col("_of")))
            .select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("copy"))
            .select("row.*"))
