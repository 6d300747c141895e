"""Where revenue comes from and where it goes: refunds, customer bridges, order value drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.ratios import ratio
from ..session import stage, store
from . import cleaning, markets, quartiles
from .periods import MIN_PREVIOUS_YEAR, as_of_date, ytd_filter


def _sum_or_zero(column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0).cast("decimal(28,2)"))


def net_revenue_monthly(deduplicated: DataFrame) -> DataFrame:
    """Monthly revenue per country before and after refunds.

    Takes de-duplicated core lines.  A refund is a dated line with a negative
    amount whose size lies within the fences of purchases.  Refunds are summed by
    order before they meet the orders that purchases have, so that the many
    refunds without an order id are one row each month.
    """
    dated = store(cleaning.filter_valid_dates(deduplicated), "dated-lines")
    valid = cleaning.filter_positive_amounts(dated)
    limits = quartiles.quartiles_lower(valid)
    purchases = quartiles.iqr_filter_two_sided(valid, limits)
    refunds = quartiles.iqr_filter_two_sided(
        dated.where(F.col("amount") < 0).withColumn("amount", -F.col("amount")), limits)
    month = ["country", cal.year_month(F.col("transaction_date")).alias("year_month")]
    known = (purchases.where(F.col("transaction_id").isNotNull())
             .select("transaction_id", F.lit(True).alias("_known")).distinct())
    returned = (refunds.groupBy(*month, "transaction_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_refunds"))
                .join(known, "transaction_id", "left")
                .withColumn("_unmatched", F.when(F.col("_known").isNull(), F.col("_n")))
                .drop("transaction_id", "_known"))
    sold = purchases.groupBy(*month).agg(F.sum("amount").alias("_gross"))
    both = sold.unionByName(returned, allowMissingColumns=True).groupBy("country", "year_month").agg(
        _sum_or_zero("_gross").alias("_gross"), _sum_or_zero("_refunds").alias("_refunds"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("refund_lines"),
        F.coalesce(F.sum("_unmatched"), F.lit(0)).alias("unmatched_refund_lines"))
    gross, back = F.col("_gross"), F.col("_refunds")
    return both.select(
        "country", "year_month", gross.cast("double").alias("gross_revenue"), "refund_lines",
        back.cast("double").alias("refunds"), (gross - back).cast("double").alias("net_revenue"),
        ratio(back, gross).alias("refund_share"), "unmatched_refund_lines")


def customer_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Explain each country's year-over-year revenue change by what its customers did.

    Years are cut at the latest month and day, as in the year-over-year summary.
    Lines without a user are one customer.  Each customer is one row a country,
    holding revenue by year, and is compared with the country's pairs of years.
    """
    cutoff = as_of_date(lines).select("cutoff_mmdd").scalar()
    counted = F.when(cal.month_day(F.col("transaction_date")) <= F.col("_cutoff"), F.col("amount"))
    yearly = stage(lines.withColumn("_cutoff", cutoff)
                   .groupBy("country", "user_id", F.year("transaction_date").cast("int").alias("year"))
                   .agg(F.sum(counted).cast("decimal(28,2)").alias("_rev")))
    previous = F.lag("year").over(Window.partitionBy("country").orderBy("year"))
    pairs = store(yearly.where(F.col("_rev").isNotNull()).select("country", "year").distinct()
                  .withColumn("prev_year", previous).where(F.col("prev_year") >= MIN_PREVIOUS_YEAR)
                  .withColumnRenamed("country", "_country"), "year-pairs")
    customers = yearly.groupBy("country", "user_id").agg(
        F.min("year").alias("_first"),
        F.map_from_entries(F.collect_list(F.struct("year", "_rev"))).alias("_by_year"))
    zero = F.lit(0).cast("decimal(28,2)")
    compared = customers.join(pairs, F.col("country").eqNullSafe(F.col("_country"))).select(
        "country", "year", "prev_year", "_first",
        F.coalesce(F.try_element_at("_by_year", F.col("year")), zero).alias("_r"),
        F.coalesce(F.try_element_at("_by_year", F.col("prev_year")), zero).alias("_p"))
    r, p = F.col("_r"), F.col("_p")
    parts = {
        "previous_revenue": p,
        "new_revenue": F.when(F.col("_first") >= F.col("year"), r),
        "reactivated_revenue": F.when((F.col("_first") < F.col("year")) & (p == 0), r),
        "expansion": F.when((p > 0) & (r > p), r - p),
        "contraction": F.when((r > 0) & (p > r), p - r),
        "lost_revenue": F.when(r == 0, p),
        "revenue": r}
    sums = compared.groupBy("country", "year", "prev_year").agg(
        *[_sum_or_zero(value).alias(f"_{name}") for name, value in parts.items()])
    kept = F.col("_previous_revenue") + F.col("_expansion") - F.col("_contraction") - F.col("_lost_revenue")
    return sums.select("country", "year", "prev_year", *[F.col(f"_{name}").cast("double").alias(name) for name in parts],
                       ratio(kept, F.col("_previous_revenue")).alias("net_retention"))


def aov_change_drivers(orders: DataFrame, market_list: DataFrame) -> DataFrame:
    """Split each market's change in order value into shifts of mix and of value.

    ``orders`` has country, transaction_date, user_type, payment_method and
    order_amount.  Per driver the effects of all segments add up to the change.
    """
    aligned = ytd_filter(orders, as_of_date(orders))
    cells = stage(markets.attach_markets(aligned, market_list).where(F.col("market_id").isNotNull())
                  .groupBy("market_id", F.year("transaction_date").cast("int").alias("year"), "user_type",
                           F.lower(F.trim("payment_method")).alias("payment_method"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("order_amount").alias("rev")))
    segments = (cells.select("market_id", "year", "n", "rev", F.inline(F.array(*[
        F.struct(F.lit(driver).alias("driver"), F.col(driver).alias("segment")) for driver in ("user_type", "payment_method")])))
        .groupBy("market_id", "year", "driver", "segment").agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")))
    in_order = Window.partitionBy("market_id").orderBy("year")
    totals = cells.groupBy("market_id", "year").agg(F.sum("n").alias("_n"), F.sum("rev").alias("_rev"))
    pairs = totals.select("market_id", "year", F.lag("year").over(in_order).alias("prev_year"), "_n",
                          F.lag("_n").over(in_order).alias("_n0"),
                          F.lag(ratio(F.col("_rev"), F.col("_n"))).over(in_order).alias("_aov0"),
                          ratio(F.col("_rev"), F.col("_n")).alias("_aov")).where(F.col("prev_year") >= MIN_PREVIOUS_YEAR)
    now = segments.join(pairs, ["market_id", "year"])
    then = (segments.withColumnsRenamed({"year": "prev_year", "n": "n0", "rev": "rev0"})
            .join(pairs, ["market_id", "prev_year"]))
    both = now.unionByName(then, allowMissingColumns=True).groupBy(
        "market_id", "year", "driver", "segment", "_n", "_n0", "_aov", "_aov0").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "n0")], F.sum("rev").alias("rev"), F.sum("rev0").alias("rev0"))
    share, share0 = ratio(F.col("n"), F.col("_n")), ratio(F.col("n0"), F.col("_n0"))
    aov, aov0 = ratio(F.col("rev"), F.col("n")), ratio(F.col("rev0"), F.col("n0"))
    return both.select(
        "market_id", "year", "driver", "segment", share.alias("order_share"), share0.alias("prev_order_share"),
        aov.alias("AOV"), aov0.alias("prev_AOV"),
        ((share - share0) * (F.coalesce(aov0, aov) - F.col("_aov0"))).alias("mix_effect"),
        F.when((F.col("n") > 0) & (F.col("n0") > 0), share * (aov - aov0)).otherwise(0.0).alias("value_effect"))
