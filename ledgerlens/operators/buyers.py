"""How many buyers markets and quarters share, from sketches of their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal

# A sketch keeps at most 2 to this power of hashed buyers, 8 bytes each.  Up to so
# many it is exact; beyond, shared buyers are off by about 0.4 % of both groups' buyers.
SKETCH_BITS = 16


def buyer_records(sold: DataFrame) -> DataFrame:
    """(market_id, quarter, buyers): a theta sketch of the distinct users of each market and calendar quarter."""
    day = F.col("transaction_date")
    quarter = F.concat_ws("-", F.year(day), cal.quarter_label(day))
    return (sold.where(F.col("user_id").isNotNull()).groupBy("market_id", quarter.alias("quarter"))
            .agg(F.theta_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("buyers")))


def buyer_overlap(records: DataFrame) -> DataFrame:
    """Estimated buyers of each two records, and how many of them are the same people.

    There are a few hundred records however many lines there are, so each is
    joined with the ones after it by their names.
    """
    named = records.select(F.struct("market_id", "quarter").alias("b"), F.col("buyers").alias("with"))
    names = named.agg(F.collect_list("b")).scalar()
    pairs = (records.select(F.struct("market_id", "quarter").alias("a"), "buyers").withColumn("all", names)
             .select("a", "buyers", F.explode(F.filter("all", lambda other: other > F.col("a"))).alias("b")))
    shared = F.theta_sketch_estimate(F.theta_intersection("buyers", "with"))
    return pairs.join(named, "b").select(
        F.col("a.market_id").alias("market_a"), F.col("a.quarter").alias("quarter_a"),
        F.col("b.market_id").alias("market_b"), F.col("b.quarter").alias("quarter_b"),
        F.theta_sketch_estimate("buyers").alias("buyers_a"), F.theta_sketch_estimate("with").alias("buyers_b"),
        shared.alias("shared_buyers"))
