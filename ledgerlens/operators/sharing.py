"""Raw lines made fit to keep or to share: customer samples and removal of lapsed ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_int64


def sample_customers(raw: DataFrame, fraction: float) -> DataFrame:
    """All lines of customers drawn with probability ``fraction``.

    The draw is a hash of the typed user id, so it doesn't depend on how the
    table is stored.  All lines without a valid id are one customer.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("customer sample"), parse_int64(F.col("user_id"))), 11) / F.lit(2.0 ** 53)
    return raw.where(draw < fraction)


def remove_lapsed_ids(raw: DataFrame, idle_days: int) -> DataFrame:
    """Set ``user_id`` to NULL on all lines of customers idle for over ``idle_days`` days.

    Idle time runs from a customer's latest landing to the latest of all lines.
    Text that is no valid id belongs to no customer and stays.
    """
    user = parse_int64(F.col("user_id"))
    limit = raw.agg((F.max("ingested_at") - F.make_dt_interval(F.lit(idle_days))).alias("limit")).scalar()
    lapsed = (raw.groupBy(user.alias("_lapsed")).agg(F.max("ingested_at").alias("_last"))
              .withColumn("_limit", limit)
              .where(F.col("_lapsed").isNotNull() & (F.col("_last") < F.col("_limit"))).select("_lapsed"))
    return (raw.join(lapsed, user == F.col("_lapsed"), "left")
            .withColumn("user_id", F.when(F.col("_lapsed").isNull(), F.col("user_id"))).select(*raw.columns))
