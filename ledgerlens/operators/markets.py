"""Markets: spelling repair, coverage, launch ramps, regional roll-ups and
validation of saved dashboard views.

Raw country text is matched to the market list after stripping white space,
Unicode composition and case folding.  The matching runs on the distinct
spellings, a table bounded by the number of spellings.  That table is stored, so
that its size is known when it is joined back to lines by exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.ratios import ratio
from ..functions.text import market_key
from ..session import stage, store
from . import periods
from .distinct import count_by_group, keys_with_tags, tag_of
from .quartiles import IQR_K

UNMAPPED = "Unmapped"


def spelling_to_market(spellings: DataFrame, markets: DataFrame,
                       text_col: str = "country") -> DataFrame:
    """Map each row's ``text_col`` to ``market_id`` (NULL when no market matches)."""
    keyed = spellings.withColumn("_mkey", market_key(F.col(text_col)))
    mk = markets.select(F.col("market_id"), market_key(F.col("country")).alias("_mkey"))
    return (keyed.join(mk, (keyed["_mkey"] == mk["_mkey"]) & (keyed["_mkey"] != ""), "left")
            .drop("_mkey"))


def country_spelling_map(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Every distinct raw country text (NULL included) with its line count and market."""
    spellings = raw.groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("lines"))
    return spelling_to_market(spellings, markets, "raw_country").select(
        "raw_country", "lines", "market_id")


def attach_markets(lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Append market_id, market_country, region, launch_date and is_active to lines."""
    distinct_countries = lines.select("country").distinct()
    mapping = spelling_to_market(distinct_countries, markets).join(
        markets.select("market_id", F.col("country").alias("market_country"), "region",
                       "launch_date", "is_active"), "market_id", "left")
    mapping = store(mapping, "country-markets")
    return lines.join(mapping, lines["country"].eqNullSafe(mapping["country"]), "left").drop(
        mapping["country"])


def market_coverage_check(lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Per market: matched lines, revenue, date range, pre-launch sales, sales while inactive."""
    days = stage(lines.groupBy("country", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))
    matched = attach_markets(days, markets).where(F.col("market_id").isNotNull())
    early = F.col("transaction_date") < F.col("launch_date")
    per = matched.groupBy("market_id").agg(
        F.sum("_n").alias("_lines"),
        F.sum("_amount").alias("_rev"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.sum(F.when(early, F.col("_n")).otherwise(0)).alias("_before"))
    j = markets.join(per, "market_id", "left")
    lines_ = F.coalesce(F.col("_lines"), F.lit(0))
    return j.select(
        "market_id", "country", "is_active", lines_.alias("lines"),
        F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue"),
        "first_purchase_date", "last_purchase_date",
        F.coalesce(F.col("_before"), F.lit(0)).alias("lines_before_launch"),
        F.when(~F.col("is_active") & (lines_ > 0), 1).otherwise(0).alias("sold_while_inactive"))


def market_launch_ramp(lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per market and month since launch."""
    matched = attach_markets(lines, markets).where(F.col("market_id").isNotNull())
    msl = cal.month_boundaries_between(F.col("transaction_date"), F.col("launch_date"))
    return matched.groupBy("market_id", msl.alias("months_since_launch")).agg(
        F.count_distinct("transaction_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.sum("amount").cast("double").alias("revenue"))


def with_region(lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Lines with ``region`` and canonical ``market_country`` ('Unmapped' when unmatched)."""
    m = attach_markets(lines, markets)
    return (m.withColumn("region", F.coalesce(F.col("region"), F.lit(UNMAPPED)))
            .withColumn("market_country", F.coalesce(F.col("market_country"), F.lit(UNMAPPED))))


def region_country_rollup(lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Yearly KPIs at country, region and overall level with exact distinct counts."""
    placed = with_region(lines, markets).withColumn(
        "places", F.array(F.struct(F.year("transaction_date").cast("int").alias("year"), "region", "market_country")))

    def level(name: str, *kept: str) -> Column:
        """The places as groups of a level, which don't tell more than the ``kept`` columns."""
        columns = {"region": "region", "country": "market_country"}
        return F.transform("places", lambda p: F.struct(p["year"].alias("year"), F.lit(name).alias("level"), *[
            (p[place] if column in kept else F.lit(None).cast("string")).alias(column) for column, place in columns.items()]))

    levels = F.concat(level("country", "region", "country"), level("region", "region"), level("all"))
    totals = stage(placed.groupBy("places").agg(F.sum("amount").alias("revenue")).select(tag_of("places"), levels.alias("groups"), "revenue"))
    revenue = totals.select(F.explode("groups").alias("group"), "revenue").groupBy("group").agg(F.sum("revenue").alias("revenue"))
    keyed = keys_with_tags(placed.withColumn("tag", tag_of("places")), ["transaction_id", "user_id"])
    orders, users = (count_by_group(keyed, key, totals.select("tag", "groups"), name)
                     for key, name in (("transaction_id", "orders"), ("user_id", "users")))
    return (revenue.join(orders, "group", "left").join(users, "group", "left").fillna(0, ["orders", "users"])
            .select("group.level", "group.region", "group.country", "group.year", F.col("revenue").cast("double").alias("revenue"),
                    "orders", "users", ratio(F.col("revenue"), F.col("orders")).alias("AOV")))


def region_yoy_summary(lines: DataFrame, markets: DataFrame) -> DataFrame:
    """YTD-aligned YoY growth per region, cut at the global as-of month-day."""
    return periods.summary_yoy(with_region(lines, markets), group_col="region")


def _trimmed_in(elements: Column, names: Column) -> Column:
    return F.filter(elements, lambda c: c.isNotNull() & F.array_contains(names, F.trim(c)))


def dashboard_view_check(views: DataFrame, markets: DataFrame) -> DataFrame:
    """Flags and problem elements of each saved dashboard view."""
    names = markets.agg(
        F.collect_set("country").alias("_all"),
        F.collect_set(F.when(~F.col("is_active"), F.col("country"))).alias("_inactive"))
    j = views.withColumns({c: names.select(c).scalar() for c in ("_all", "_inactive")})
    countries, pms = F.col("countries"), F.col("payment_methods")

    def nulls(arr: Column) -> Column:
        return F.coalesce(F.size(F.filter(arr, lambda c: c.isNull())), F.lit(0))

    unknown = F.filter(countries,
                       lambda c: c.isNotNull() & ~F.array_contains(F.col("_all"), F.trim(c)))
    return j.select(
        "view_id",
        F.when(F.size(countries) == 0, 1).otherwise(0).alias("empty_countries"),
        F.when(F.col("date_from").isNotNull() & F.col("date_to").isNotNull()
               & (F.col("date_from") > F.col("date_to")), 1).otherwise(0).alias("reversed_dates"),
        (nulls(countries) + nulls(pms)).cast("int").alias("null_elements"),
        unknown.alias("unknown_countries"),
        _trimmed_in(countries, F.col("_inactive")).alias("inactive_countries"))


def _selects(view: Column) -> Column:
    """Whether a saved view selects the lines of a (country, payment_method, transaction_date)."""
    def listed(name: str, value: str) -> Column:
        return view[name].isNull() | F.exists(view[name], lambda text: F.trim(text) == F.col(value))

    day = F.col("transaction_date")
    return (listed("countries", "country") & listed("payment_methods", "payment_method")
            & (view["date_from"].isNull() | (day >= view["date_from"]))
            & (view["date_to"].isNull() | (day <= view["date_to"])))


def filtered_kpis(lines: DataFrame, views: DataFrame) -> DataFrame:
    """Headline KPIs for each saved view over the lines its filters select.

    Filters only see a line's country, payment method and date, so the views are
    matched once for each such cell, and orders and customers collect the views of
    their cells.  No line is copied for a view.  The views, which people save by
    hand, travel as one value.
    """
    cell = ["country", "payment_method", "transaction_date"]
    saved = views.agg(F.collect_list(F.struct(
        "view_id", "countries", "payment_methods", "date_from", "date_to")).alias("v")).scalar()
    cells = store(
        lines.groupBy(*cell).agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_rev"))
        .withColumn("_saved", saved)
        .select(*cell, "_lines", "_rev", F.transform(F.filter("_saved", _selects), lambda v: v["view_id"]).alias("_views"))
        .where(F.size("_views") > 0).withColumn("tag", tag_of("_views")), "view-cells")
    sums = (cells.select(F.explode("_views").alias("view_id"), "_lines", "_rev")
            .groupBy("view_id").agg(F.sum("_lines").alias("_lines"), F.sum("_rev").alias("_rev")))
    marked = lines.join(cells.select(*[F.col(c).alias(f"_{c}") for c in cell], "tag"),
                        [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cell])
    keyed = keys_with_tags(marked, ["transaction_id", "user_id"])
    groups = cells.select("tag", F.col("_views").alias("groups")).distinct()

    def distinct_per_view(key: str, name: str) -> DataFrame:
        return count_by_group(keyed, key, groups, name).withColumnRenamed("group", "view_id")

    j = (views.select("view_id").join(sums, "view_id", "left")
         .join(distinct_per_view("transaction_id", "_orders"), "view_id", "left")
         .join(distinct_per_view("user_id", "_users"), "view_id", "left"))
    return j.select(
        "view_id", F.coalesce(F.col("_lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("_users"), F.lit(0)).alias("users"),
        ratio(F.col("_rev"), F.col("_orders")).alias("AOV"))


def sold_lines(lines: DataFrame, markets: DataFrame, last_landing: DataFrame) -> DataFrame:
    """Lines of listed markets, with their market, from its launch to the day of the last landing (one value)."""
    return (attach_markets(lines, markets).withColumn("_end", last_landing.scalar())
            .where(F.col("transaction_date").between(F.col("launch_date"), F.col("_end"))).drop("_end"))


ALERT_DAYS = 28  # preceding days that a day is compared with


def daily_sales_alerts(lines: DataFrame, markets: DataFrame, last_landing: DataFrame) -> DataFrame:
    """Sales of each market on every day since its launch, unusual days flagged.

    A day is 'low' or 'high' when its revenue lies outside the 1.5 IQR fences of
    the 28 days before it.  Lines before a market's launch or after the day of
    the last landing (``last_landing``, one value) are left out.
    """
    days = stage(sold_lines(lines, markets, last_landing).groupBy("market_id", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("transaction_id").alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("_rev")))
    calendar = (markets.withColumn("_end", days.agg(F.max("day").alias("d")).scalar())
                .where(F.col("launch_date") <= F.col("_end"))
                .select("market_id", F.explode(F.sequence("launch_date", "_end")).alias("day")))
    before = Window.partitionBy("market_id").orderBy("day").rowsBetween(-ALERT_DAYS, -1)
    filled = (calendar.join(days, ["market_id", "day"], "left")
              .fillna(0, ["lines", "orders"])
              .withColumn("_rev", F.coalesce("_rev", F.lit(0).cast("decimal(28,2)")))
              .withColumn("_past", F.array_sort(F.collect_list("_rev").over(before))))
    full = F.size("_past") == ALERT_DAYS
    q1, q3 = F.get("_past", F.lit(6)), F.get("_past", F.lit(20))
    margin = (q3 - q1) * F.lit(IQR_K)
    fenced = filled.withColumns({"_low": F.when(full, q1 - margin), "_high": F.when(full, q3 + margin)})
    return fenced.select(
        "market_id", "day", "lines", "orders", F.col("_rev").cast("double").alias("revenue"),
        F.col("_low").cast("double").alias("lower_bound"), F.col("_high").cast("double").alias("upper_bound"),
        F.when(F.col("_rev") < F.col("_low"), "low").when(F.col("_rev") > F.col("_high"), "high")
        .when(F.col("_low").isNotNull(), "none").alias("alert"))
