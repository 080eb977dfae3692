"""Interleave the sources of a corpus so that each keeps its target share throughout."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.session import read_table

BLOCK_CHARS = 100_000
#: Blocks that a plan may have, about 8 MB; a larger corpus gets longer blocks instead of more.
MAX_BLOCKS = 1_000_000


def fair_pattern(blocks: dict[str, int], weights: dict[str, float] | None = None) -> np.ndarray:
    """The source of every slot, so that each source keeps its share until its blocks run out.

    Think of all sources as flowing at once, in proportion to their ``weights``
    (by default their blocks); when one runs dry, the others share on. A block is
    released in the slot in which it starts to flow and due in the one in which it
    ends. Each slot takes the released block that is due first. After any number of
    slots every source then is less than one block away from its exact share.
    """
    names = sorted(source for source, n in blocks.items() if n > 0)
    count = np.array([blocks[source] for source in names], np.int64)
    weight = np.array([(weights or blocks)[source] for source in names], float)
    dry = count / weight
    order = np.argsort(dry)
    emptied = np.append(0, np.cumsum(count[order]))
    flowing = np.append(np.cumsum(weight[order][::-1])[::-1], 0)

    source = np.repeat(np.arange(len(names)), count)
    number = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
    start = number / weight[source]
    gone = np.searchsorted(dry[order], start, side="right")
    release = np.floor(emptied[gone] + start * flowing[gone] + 1e-6)  # a rounding error must not release a block a slot early
    by_due = np.lexsort((source, (number + 1) / weight[source]))
    rank = np.empty_like(by_due)
    rank[by_due] = np.arange(len(by_due))

    by_release = np.argsort(release, kind="stable")
    released = np.searchsorted(release[by_release], np.arange(len(source)), side="right").tolist()
    waiting, ready, taken, done = rank[by_release].tolist(), [], [], 0
    for upto in released:
        while done < upto or not ready:
            heapq.heappush(ready, waiting[done])
            done += 1
        taken.append(heapq.heappop(ready))
    return np.array(names, object)[source[by_due[np.array(taken, np.int64)]]]


@dataclass
class Phases:
    """The slots of all blocks, source by source, and where in ``slots`` each source begins."""

    first: dict[str, int]
    slots: np.ndarray


def plan_phases(blocks: dict[str, int], weights: dict[str, float]) -> Phases:
    """Plan slots for all blocks of all sources.

    Sources without a positive weight follow last, in proportion to their size.
    """
    weighted = {source: n for source, n in blocks.items() if weights.get(source, 0) > 0}
    rest = {source: n for source, n in blocks.items() if source not in weighted}
    codes, names = pd.factorize(np.concatenate([fair_pattern(weighted, weights), fair_pattern(rest)]))
    counts = np.bincount(codes, minlength=len(names))
    return Phases(dict(zip(names, (np.cumsum(counts) - counts).tolist())), np.argsort(codes, kind="stable"))


def slots_of(phases: Phases, source: str | pd.Series, blocks: np.ndarray) -> np.ndarray:
    """The slot of each given block, of one source or of a source each."""
    return phases.slots[pd.Series(source).map(phases.first).to_numpy(np.int64) + blocks]


def smoothed_weights(sizes: dict[str, int], exponent: float = 0.7) -> dict[str, float]:
    """Weights that raise small sources: each source's size to a power below one."""
    return {source: float(size) ** exponent for source, size in sizes.items()}


def schedule_documents(
    docs: DataFrame, columns: list[str], weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Give every document a place in a mix of its sources.

    ``docs`` has ``doc_id``, ``source`` and ``n_chars``; ``weights`` maps sources
    to target weights, by default :func:`smoothed_weights` of their sizes. The
    result has ``row`` (a struct of ``columns``), ``source``, ``block``, ``slot``
    and ``place``; the mix is the order of ``slot, place``. No document is left
    out or repeated. A NULL source is a source of its own, named "", and a NULL
    or negative length counts as empty.

    Each source is shuffled by a hash of the id and cut into blocks of
    ``block_chars``, or of one part in ``max_blocks`` of the corpus if that is
    longer. Running lengths are summed in many buckets per source, so a source
    that holds most rows is no bottleneck; only the total length of each source
    comes to the driver, which plans one number per block. The plan therefore
    does not grow with the corpus beyond ``max_blocks`` and one block per source.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.struct(*columns).alias("row"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        (F.greatest(F.coalesce(F.col("n_chars").cast("bigint"), F.lit(0)), F.lit(0)) + 1).alias("size"),
        F.xxhash64("doc_id").alias("shuffled"),
    ).withColumn("bucket", F.pmod(F.col("shuffled"), F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    sizes = {source: total for source, total in sums.groupBy("source").agg(F.sum("total")).collect()}
    block_chars = max(block_chars, -(-sum(sizes.values()) // max_blocks))
    phases = plan_phases({s: -(-size // block_chars) for s, size in sizes.items()}, weights or smoothed_weights(sizes))

    @F.pandas_udf("bigint")
    def slot(source: pd.Series, block: pd.Series) -> pd.Series:
        return pd.Series(slots_of(phases, source, block.to_numpy()))

    before = F.sum("total").over(Window.partitionBy("source").orderBy("bucket")) - F.col("total")
    offsets = sums.select("source", "bucket", before.alias("before"))
    running = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("shuffled").rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.withColumn("running", F.coalesce(running, F.lit(0))).join(offsets, ["source", "bucket"])
    placed = placed.withColumn("place", F.col("before") + F.col("running"))
    placed = placed.withColumn("block", F.floor(F.col("place") / block_chars).cast("bigint"))
    return placed.select("row", "source", "block", slot("source", "block").alias("slot"), "place")


def mix_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with the same columns, its rows in the order of the mix, also across files when written."""
    placed = schedule_documents(docs, docs.columns, weights)
    return placed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of the documents table stands in the mix of its sources."""
    placed = schedule_documents(read_table(spark, data_dir, "documents"), ["doc_id"])
    return placed.select("row.doc_id", "source", "block", "slot", "place")
