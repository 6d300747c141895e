"""Positions in a global order, computed without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  The helpers here keep the work spread out:

* :func:`number_rows` range-sorts the rows, stores them with their partition
  and their place in it, counts rows per partition (a table with one row per
  partition), and adds the partition's offset to each row's index inside its
  partition.  Rows with equal sort keys never need to share a partition, so a
  hot key does not concentrate in one task.
* :func:`order_statistics` finds the values at chosen ranks of a (possibly
  repeated) numeric column.  It first collapses rows to ``(value, count)``,
  so a value held by a third of all rows is a single row, then cumulates the
  counts inside magnitude buckets whose number is bounded by the data type,
  not by the data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage, store

# Sub-buckets per doubling of |value| in order_statistics; a decimal(18,2)
# spans at most ~54 doublings, so there are at most ~1,750 buckets.
BUCKETS_PER_DOUBLING = 16


def number_rows(df: DataFrame, order_cols: Sequence[Column | str], rn_col: str = "rn",
                n_col: str | None = None) -> DataFrame:
    """Append ``rn`` = 1..n in the order of ``order_cols`` (and optionally ``n``).

    The order must be total for the numbering to be unique.  The sort is
    stored once with each row's place, so both the per-partition counts and the
    numbering read the same, fixed layout.
    """
    tagged = store(df.sort(*order_cols).select("*", F.spark_partition_id().alias("_part"),
                                               F.monotonically_increasing_id().alias("_row_id")), "sorted-rows")
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    by_part = Window.orderBy("_part")
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    # monotonically_increasing_id keeps the partition index in its upper 31 bits
    # and the row's index within the partition in the lower 33 bits.
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(rn_col, (F.col("_before") + local_index + 1).cast("long"))
    if n_col:
        out = out.withColumn(n_col, F.col("_total").cast("long"))
    return out.drop("_part", "_row_id", "_before", "_total")


def _magnitude_bucket(value: Column) -> Column:
    """A bucket id that never decreases as ``value`` grows."""
    size = F.floor(F.log2(F.abs(value).cast("double") + 1) * BUCKETS_PER_DOUBLING)
    return F.when(value < 0, -size).otherwise(size).cast("int")


def order_statistics(df: DataFrame, value_col: str,
                     positions: Callable[[Column], dict[str, Column]], count_col: str | None = None) -> DataFrame:
    """One row: ``n`` and, for each name in ``positions(n)``, the value at that rank.

    ``positions`` maps the row count to 1-based ranks; the value at rank k is
    the k-th smallest value counting repeats.  A rank outside 1..n gives NULL.
    NULL values are ignored.  ``count_col`` says how often each row's value occurs,
    where that has been counted before.
    """
    # (value, count) is read three times below; it is small (one row per
    # distinct value), so it is staged once instead of re-aggregated.
    counts = stage(df.where(F.col(value_col).isNotNull())
                   .groupBy(value_col).agg((F.sum(count_col) if count_col else F.count(F.lit(1))).alias("_cnt"))
                   .withColumn("_bucket", _magnitude_bucket(F.col(value_col))))
    buckets = counts.groupBy("_bucket").agg(F.sum("_cnt").alias("_bucket_rows"))
    by_bucket = Window.orderBy("_bucket")
    bucket_offsets = buckets.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = (Window.partitionBy("_bucket").orderBy(value_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = (counts.join(F.broadcast(bucket_offsets), "_bucket")
                  .withColumn("_cum", F.col("_before") + F.sum("_cnt").over(within)))
    total = counts.agg(F.coalesce(F.sum("_cnt"), F.lit(0)).cast("long").alias("n"))
    ranks = positions(F.col("n"))
    ranked = total.select("n", *[r.cast("long").alias(f"_k_{name}") for name, r in ranks.items()])
    picks = cumulative.withColumns(
        {f"_k_{name}": ranked.select(f"_k_{name}").scalar() for name in ranks}).agg(*[
        F.min(F.when((F.col("_cum") >= F.col(f"_k_{name}")) & (F.col(f"_k_{name}") >= 1),
                     F.col(value_col))).alias(name)
        for name in ranks])
    return total.select("n", *[picks.select(name).scalar().alias(name) for name in ranks])
