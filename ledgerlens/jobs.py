"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``purchase_lines``, ``market_list``, ``dashboard_views`` as Parquet)
and returns the job's result as a DataFrame.

These are the library's public entry points; each one states the business
question it answers.  The heavy lifting lives in :mod:`ledgerlens.operators`
and :mod:`ledgerlens.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import calendar as cal
from .operators import cleaning, customers, orders, periods, reports
from .plans import core, mart
from .session import store
from .sources.sinks import materialize_table
from .sources.tables import read_purchase_lines

CORE_LINE_COLUMNS = cleaning.LINE_COLUMNS


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchase_lines(spark, data_dir)


def _core_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.clean_lines(_raw(spark, data_dir))


def _mart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.clean_lines(_raw(spark, data_dir))


def _mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_orders(_mart_lines(spark, data_dir))


def _staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart orders built once, for jobs that read them several times."""
    return store(_mart_orders(spark, data_dir), "orders")


# --- cleaning -------------------------------------------------------------

def core_standardized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line typed under the trimming rules (ids as integers)."""
    return core.standardized_lines(_raw(spark, data_dir))


def mart_standardized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line typed under the untrimmed rules (ids as text, date parsed)."""
    return mart.standardized_lines(_raw(spark, data_dir))


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text with the calendar date it denotes, or NULL."""
    from .functions.parsing import parse_date_text
    texts = (_raw(spark, data_dir).where(F.col("transaction_date").isNotNull())
             .select(F.col("transaction_date").alias("raw_text")).distinct())
    return texts.select("raw_text", parse_date_text(F.col("raw_text")).alias("parsed_date"))


def core_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats removed, the date still compared as trimmed text."""
    return core.dedup_lines(_raw(spark, data_dir))


def mart_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats removed after the date is parsed (clock-time copies collapse)."""
    return mart.dedup_lines(_raw(spark, data_dir))


def core_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated core lines with a usable, non-placeholder date and a positive amount."""
    return core.valid_lines(_raw(spark, data_dir))


def mart_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated mart lines dated from 2020-01-01 with a positive amount."""
    return mart.valid_lines(_raw(spark, data_dir))


def core_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global Q1/Q3 of valid core amounts (lower order statistic) and 1.5 IQR fences."""
    return core.amount_quartiles(_raw(spark, data_dir))


def mart_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global Q1/Q3 of valid mart amounts (linear interpolation) and the upper fence."""
    return mart.amount_quartiles(_raw(spark, data_dir))


def core_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid core lines flagged when strictly outside the global fences."""
    return core.outlier_flags(_raw(spark, data_dir))


def core_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core lines: valid lines inside the two-sided fence."""
    return _core_lines(spark, data_dir)


def mart_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart lines: valid lines at or below the upper fence."""
    return _mart_lines(spark, data_dir)


def amount_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid mart line numbered by its place in the global amount order."""
    from .operators.positions import number_rows
    valid = mart.valid_lines(_raw(spark, data_dir))
    order = [F.col("amount").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in
        ("transaction_id", "user_id", "country", "payment_method", "transaction_date")]
    return number_rows(valid, order, "rn", "n").select(*CORE_LINE_COLUMNS, "rn", "n")


# --- core tables and summaries -------------------------------------------

def core_transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with calendar parts and each user's line-level history."""
    return materialize_table(core.transactions_enriched(_raw(spark, data_dir)), "core_transactions_enriched")


def summary_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per country from the enriched lines."""
    return materialize_table(
        reports.summary_country_month(core.transactions_enriched(_raw(spark, data_dir))), "summary_country_month")


def as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cleaned date of core lines and of mart orders, with their 'MM-DD'."""
    raw = _raw(spark, data_dir)
    c = periods.as_of_date(core.clean_lines(raw)).select(
        F.col("max_date").alias("core_max_date"), F.col("cutoff_mmdd").alias("core_cutoff_mmdd"))
    m = periods.as_of_date(mart.mart_orders(mart.clean_lines(raw))).select(
        F.col("max_date").alias("mart_max_date"), F.col("cutoff_mmdd").alias("mart_cutoff_mmdd"))
    return c.select("*", *[m.select(name).scalar().alias(name) for name in m.columns])


def ytd_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date totals per country and year, cut at the latest month-day."""
    lines = _core_lines(spark, data_dir)
    return periods.ytd_totals(lines, periods.as_of_date(lines))


def yoy_previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """YTD totals with the country's previous available year attached."""
    lines = _core_lines(spark, data_dir)
    return periods.yoy_previous_period(periods.ytd_totals(lines, periods.as_of_date(lines)))


def summary_country_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """YTD-aligned YoY growth of revenue, orders and AOV per country."""
    return materialize_table(periods.summary_yoy(_core_lines(spark, data_dir)), "summary_country_yoy")


def market_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country-year labelled At Risk, Volume-driven, Healthy or Other."""
    return periods.market_segmentation(periods.summary_yoy(_core_lines(spark, data_dir)))


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue growth split into order-volume, order-value and interaction effects."""
    return periods.growth_decomposition(periods.summary_yoy(_core_lines(spark, data_dir)))


def country_growth_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """YoY growth, segment, decomposition and user growth per country and year."""
    from .functions.ratios import growth, ratio
    lines = _core_lines(spark, data_dir)
    prev = periods.yoy_previous_period(periods.ytd_totals(lines, periods.as_of_date(lines)))
    seg = periods.market_segmentation(periods.yoy_growth(prev))
    p = prev.select("country", "year", "prev_users", "prev_orders")
    j = seg.join(p, [seg["country"].eqNullSafe(p["country"]), seg["year"] == p["year"]])
    return j.select(
        seg["country"], seg["year"], "revenue", "orders", "users", "AOV", "revenue_growth",
        "orders_growth", "AOV_change", "market_segment",
        growth(F.col("users"), F.col("prev_users")).alias("users_growth"),
        (ratio(ratio(F.col("orders"), F.col("users")),
               ratio(F.col("prev_orders"), F.col("prev_users"))) - 1
         ).alias("orders_per_user_change"))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline revenue, orders, users and AOV over all core lines."""
    return reports.kpi_overview(_core_lines(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs per calendar month over all countries."""
    return reports.monthly_trend(_core_lines(spark, data_dir))


def growth_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """YTD totals per country and year split into new and returning lines."""
    return reports.growth_by_user_type(core.transactions_enriched(_raw(spark, data_dir)))


def quarterly_country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly KPIs per country with change against the same quarter last year."""
    return reports.quarterly_country_kpis(_core_lines(spark, data_dir))


def weekday_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders by weekday per country."""
    return reports.weekday_revenue_profile(_core_lines(spark, data_dir))


def value_bucket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of low, mid and high value lines per country and year."""
    return reports.value_bucket_mix(core.label_lines(_core_lines(spark, data_dir)))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by payment method per country."""
    return reports.payment_method_mix(_core_lines(spark, data_dir))


def top_users_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue customers of each country."""
    return reports.top_users_by_revenue(_core_lines(spark, data_dir))


def outlier_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, how many valid lines the global fences remove."""
    return reports.outlier_share_by_country(core.outlier_flags(_raw(spark, data_dir)))


def core_vs_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines and revenue kept by the core versus the mart rules."""
    raw = _raw(spark, data_dir)
    return reports.core_vs_mart_reconciliation(core.clean_lines(raw), mart.clean_lines(raw))


def approx_distinct_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly line counts and approximate distinct buyers per country."""
    return reports.approx_distinct_users_monthly(_core_lines(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based global quantiles of valid core amounts."""
    return reports.approx_amount_quantiles(core.valid_lines(_raw(spark, data_dir)))


def country_amount_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of core line amounts per country."""
    return reports.country_amount_percentiles_approx(_core_lines(spark, data_dir))


# --- mart tables ------------------------------------------------------------

def mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart lines rolled up to one row per order id."""
    return _mart_orders(spark, data_dir)


def order_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: sequence, previous and latest purchase, tenure, cohort, value bucket."""
    return mart.order_history_features(_staged_orders(spark, data_dir))


def global_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order total over all mart orders."""
    return orders.global_avg_order_value(_mart_orders(spark, data_dir))


def country_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of order countries by all-time revenue."""
    return orders.country_revenue_rank(_mart_orders(spark, data_dir))


def assign_line_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart lines with a gapless line_id in the global line order."""
    return mart.assign_line_id(_mart_lines(spark, data_dir)).select(
        "line_id", *CORE_LINE_COLUMNS)


def line_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each mart line."""
    return mart.calendar_features(_mart_lines(spark, data_dir)).select(
        *CORE_LINE_COLUMNS, *mart.CALENDAR_COLUMNS)


def ytd_line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart lines marked current YTD, prior YTD or other."""
    raw = _raw(spark, data_dir)
    lines = mart.clean_lines(raw)
    as_of = periods.as_of_date(mart.mart_orders(lines))
    return periods.ytd_line_flags(lines, as_of)


def user_lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lifetime revenue, orders, last purchase and idle days."""
    o = _staged_orders(spark, data_dir)
    return customers.user_lifetime_metrics(o, periods.as_of_date(o))


def _user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _staged_orders(spark, data_dir)
    return customers.user_segments(customers.user_lifetime_metrics(o, periods.as_of_date(o)))


USER_SEGMENT_COLUMNS = ("user_id", "revenue_ntile", "top20_flag", "lifecycle_stage",
                        "recency_bucket", "frequency_segment", "pseudo_churn_flag",
                        "at_risk_user_flag", "active_user_flag", "user_value_segment")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue quintile and rule-based segments per customer."""
    return _user_segments(spark, data_dir).select(*USER_SEGMENT_COLUMNS)


def user_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and lifetime revenue per lifecycle, frequency and value segment."""
    seg = _user_segments(spark, data_dir).where(F.col("user_id").isNotNull())
    return seg.groupBy("lifecycle_stage", "frequency_segment", "user_value_segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("user_lifetime_revenue").cast("double").alias("revenue"))


def top20_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top fifth of customers, overall and per lifecycle stage."""
    from .functions.ratios import ratio
    seg = _user_segments(spark, data_dir)
    stage = F.coalesce(F.col("lifecycle_stage"), F.lit("All"))
    top = F.col("top20_flag") == 1
    agg = seg.rollup("lifecycle_stage").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(top).alias("top20_users"),
        F.sum("user_lifetime_revenue").alias("_rev"),
        F.coalesce(F.sum(F.when(top, F.col("user_lifetime_revenue"))),
                   F.lit(0).cast("decimal(28,2)")).alias("_top_rev"),
        F.grouping("lifecycle_stage").alias("_g"))
    return agg.select(F.when(F.col("_g") == 1, F.lit("All")).otherwise(stage)
                      .alias("lifecycle_stage"),
                      "users", "top20_users",
                      F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue"),
                      F.col("_top_rev").cast("double").alias("top20_revenue"),
                      ratio(F.col("_top_rev"), F.col("_rev")).alias("top20_share"))


def _history_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(mart.order_history_features(_staged_orders(spark, data_dir)).where(F.col("user_id").isNotNull()).select(
        "user_id", "country", "transaction_date", "order_amount", "order_sequence", "days_since_last_purchase",
        "cohort_month", "months_since_first_purchase"), "order-history")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase cohort buying at each month offset."""
    from .operators.cohorts import cohort_retention as build
    return build(_history_known_users(spark, data_dir))


def cohort_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and buyers by cohort and month offset with cumulative revenue per customer."""
    from .operators.cohorts import cohort_revenue_matrix as build
    return build(_history_known_users(spark, data_dir))


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders and revenue from first versus repeat orders per country."""
    from .operators.cohorts import new_vs_returning_monthly as build
    return build(mart.order_history_features(_staged_orders(spark, data_dir)))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical days between consecutive orders per country and year."""
    from .operators.cohorts import repeat_purchase_gaps as build
    return build(_history_known_users(spark, data_dir))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by number of lines per order, per country and year."""
    o = orders.order_rollup(_mart_lines(spark, data_dir), with_line_count=True)
    return (o.withColumn("year", F.year("transaction_date").cast("int"))
            .groupBy("country", "year", F.col("lines").alias("lines_per_order"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_amount").cast("double").alias("revenue")))


def mixed_attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose mart lines disagree on user, country, payment method or date."""
    return orders.mixed_attribute_orders(_mart_lines(spark, data_dir))


def transactions_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 49-column mart keyed by line_id."""
    return mart.build_mart(_raw(spark, data_dir))


# --- markets and dashboard views --------------------------------------------

def _markets(spark: SparkSession, data_dir: str) -> DataFrame:
    from .sources.tables import read_market_list
    return read_market_list(spark, data_dir)


def country_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw country spelling with its line count and the market it denotes."""
    from .operators import markets
    return markets.country_spelling_map(_raw(spark, data_dir), _markets(spark, data_dir))


def market_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales per listed market, pre-launch sales and sales while inactive."""
    from .operators import markets
    return markets.market_coverage_check(_core_lines(spark, data_dir), _markets(spark, data_dir))


def market_launch_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers and revenue per market by months since launch."""
    from .operators import markets
    return markets.market_launch_ramp(_core_lines(spark, data_dir), _markets(spark, data_dir))


def region_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly KPIs at country, region and overall level in one table."""
    from .operators import markets
    return markets.region_country_rollup(_core_lines(spark, data_dir), _markets(spark, data_dir))


def region_yoy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """YTD-aligned YoY growth per region of the market list."""
    from .operators import markets
    return markets.region_yoy_summary(_core_lines(spark, data_dir), _markets(spark, data_dir))


def dashboard_view_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of each saved dashboard view: empty lists, reversed dates, unknown names."""
    from .operators import markets
    from .sources.tables import read_dashboard_views
    return markets.dashboard_view_check(read_dashboard_views(spark, data_dir),
                                        _markets(spark, data_dir))


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs of every saved dashboard view under its own filters."""
    from .operators import markets
    from .sources.tables import read_dashboard_views
    return markets.filtered_kpis(_core_lines(spark, data_dir),
                                 read_dashboard_views(spark, data_dir))


# --- landing quality ---------------------------------------------------------

def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that landed more than once, with copies, files and landing times."""
    from .operators import quality
    return quality.duplicate_line_report(_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, empty and padded text, distinct values and longest value per raw column."""
    from .operators import quality
    return quality.raw_column_profile(_raw(spark, data_dir))


def ingest_file_audit(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per landed file: rows, bad dates, bad amounts, missing ids and repeats."""
    from .streaming import landing_streams
    return landing_streams.file_audits(_line_stream(spark, data_dir), state_dir or _stream_state(spark, "file-audits"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per country and month that landed 30 or more days late."""
    from .operators import quality
    return quality.late_arrival_profile(_raw(spark, data_dir))


def late_restatement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country-month at month close versus final."""
    from .operators import quality
    return quality.late_restatement_by_month(_raw(spark, data_dir))


def validate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its verdict under the core rules.

    Stores the good lines, the rejected ones with their reason, and the count of
    each reason as tables ``valid_raw_lines``, ``quarantined_raw_lines`` and
    ``raw_line_verdicts``.  The first two hold customer ids, so each run replaces
    them and leaves no earlier version.
    """
    from .operators import quality
    from .sources.sinks import replace_table
    judged = store(quality.validate_raw_lines(_raw(spark, data_dir)), "judged-lines")
    good = replace_table(judged.where("reason = 'ok'").drop("reason"), "valid_raw_lines")
    rejected = replace_table(judged.where("reason <> 'ok'"), "quarantined_raw_lines")
    materialize_table(judged.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")), "raw_line_verdicts")
    return good.withColumn("reason", F.lit("ok")).unionByName(rejected)


# Landing time of the report that core_lines_as_landed reproduces by default.
DEFAULT_LANDED_BEFORE = "2025-01-01 00:00:00"


def core_lines_as_landed(spark: SparkSession, data_dir: str,
                         landed_before: str = DEFAULT_LANDED_BEFORE) -> DataFrame:
    """The core lines exactly as they stood before a past landing time."""
    raw = _raw(spark, data_dir).where(
        F.col("ingested_at") < F.lit(landed_before).cast("timestamp_ntz"))
    return core.clean_lines(raw)


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of each core cleaning stage."""
    from .operators import quality
    return materialize_table(quality.qc_stage_counts(_raw(spark, data_dir)), "qc_summary")


# --- replays -----------------------------------------------------------------

def yoy_as_of_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """YoY comparison and market segments as they stood at each month end since 2024-01."""
    from .operators import replay
    return replay.yoy_as_of_backfill(_core_lines(spark, data_dir))


def lifecycle_transitions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between lifecycle stages from month end to month end."""
    from .operators import replay
    o = _staged_orders(spark, data_dir)
    return replay.lifecycle_transitions_monthly(o, periods.as_of_date(o))


# --- stored tables and exports -------------------------------------------------

MONTHLY_EXPORT_SCHEMA = (
    "country string, year int, year_month string, orders bigint, users bigint, revenue double, "
    "AOV double, revenue_per_user double, returning_order_share double, "
    "low_value_order_share double")


def _export_summaries(monthly: DataFrame, yoy: DataFrame, export_dir: str) -> str:
    from .sources.sinks import export_csv
    monthly_path = f"{export_dir}/summary_country_month"
    export_csv(monthly, monthly_path, ["country", "year_month"])
    export_csv(yoy, f"{export_dir}/summary_country_yoy", ["country", "year"])
    return monthly_path


def export_summary_csv(spark: SparkSession, data_dir: str,
                       export_dir: str | None = None) -> DataFrame:
    """Write the monthly and YoY summaries as ordered header CSVs; return the monthly file."""
    from pyspark.sql.types import _parse_datatype_string

    from .sources.sinks import default_table_dir, new_run_id, read_export
    lines = store(_core_lines(spark, data_dir), "core-lines")
    monthly = reports.summary_country_month(core.enrich_lines(lines))
    yoy = periods.summary_yoy(lines)
    target = export_dir or f"{default_table_dir(spark)}/exports/run={new_run_id()}"
    path = _export_summaries(monthly, yoy, target)
    return read_export(spark, path, _parse_datatype_string(MONTHLY_EXPORT_SCHEMA))


REBUILT_TABLES = ("core_transactions_enriched", "transactions_mart", "summary_country_month",
                  "summary_country_yoy", "qc_summary")


def rebuild_all_tables(spark: SparkSession, data_dir: str,
                       table_dir: str | None = None) -> DataFrame:
    """Rebuild every result table from the raw lines in dependency order.

    Core is stored first and both summaries read the stored core table.  Each
    table is written as a new version and switched in one catalog update, so
    a rerun after a stop ends with the same tables.  The two summary CSV
    exports are written next to the tables.  Returns each table's row count.
    """
    from .operators import quality
    from .sources.sinks import default_table_dir, new_run_id
    run_id = new_run_id()
    base = table_dir or default_table_dir(spark)
    raw = _raw(spark, data_dir)
    stored_core = materialize_table(core.transactions_enriched(raw),
                                    "core_transactions_enriched", base, run_id)
    monthly = materialize_table(reports.summary_country_month(stored_core),
                                "summary_country_month", base, run_id)
    yoy = materialize_table(periods.summary_yoy(stored_core.select(*CORE_LINE_COLUMNS)),
                            "summary_country_yoy", base, run_id)
    materialize_table(mart.build_mart(raw), "transactions_mart", base, run_id)
    materialize_table(quality.qc_stage_counts(raw), "qc_summary", base, run_id)
    _export_summaries(monthly, yoy, f"{base}/exports/run={run_id}")
    counts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in REBUILT_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- streams -------------------------------------------------------------------
# A job that is given the state_dir of an earlier run goes on where that one stopped.

def _stream_state(spark: SparkSession, name: str) -> str:
    from .session import scratch_dir
    return scratch_dir(spark, f"streams/{name}")


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from .streaming.landing_streams import read_lines_stream
    return read_lines_stream(spark, f"{data_dir.rstrip('/')}/purchase_lines*.parquet")


def stream_dedup_lines(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each distinct raw line passed on once, at its first landing, from the line stream."""
    from .streaming import landing_streams
    return landing_streams.first_sightings(_line_stream(spark, data_dir),
                                           state_dir or _stream_state(spark, "dedup"))


def stream_first_purchases(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each customer's first valid purchase, detected from the line stream."""
    from .streaming import landing_streams
    return landing_streams.first_purchases(_line_stream(spark, data_dir),
                                           state_dir or _stream_state(spark, "first-purchases"))


def stream_user_activity(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-customer recency, orders, lines and revenue maintained from the line stream."""
    from .streaming import landing_streams
    return landing_streams.user_activity(_line_stream(spark, data_dir),
                                         state_dir or _stream_state(spark, "user-activity"))


def stream_country_month_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monthly country KPIs of on-time lines kept current from the line stream."""
    from .streaming import landing_streams
    return landing_streams.country_month_kpis(_line_stream(spark, data_dir),
                                              state_dir or _stream_state(spark, "country-month"))


# --- learned views -------------------------------------------------------------

def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's risk of buying nothing in the data's last 90 days."""
    from .operators import models
    o = _staged_orders(spark, data_dir)
    return models.churn_propensity(o, periods.as_of_date(o))


def rfm_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered on recency, frequency and monetary value."""
    from .operators import models
    o = _staged_orders(spark, data_dir)
    return models.rfm_clusters(o, periods.as_of_date(o))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next months' revenue and orders per country from the monthly summary trend."""
    from .operators import models
    lines = _core_lines(spark, data_dir)
    monthly = core.label_lines(lines).groupBy("country", "year_month").agg(
        F.sum("amount").cast("double").alias("revenue"), F.count_distinct("transaction_id").alias("orders"))
    return models.monthly_revenue_forecast(monthly, periods.as_of_date(lines))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue expected from each customer over 90 days, beside what they spent."""
    from .operators import models
    o = _staged_orders(spark, data_dir)
    return models.customer_value_forecast(o, periods.as_of_date(o))


# --- refunds, customers and order value ------------------------------------------

def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per country after refunds."""
    from .operators import revenue
    return revenue.net_revenue_monthly(core.dedup_lines(_raw(spark, data_dir)))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue change per country from new, returning, growing, shrinking and lost customers."""
    from .operators import revenue
    return revenue.customer_revenue_bridge(_core_lines(spark, data_dir))


def aov_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each market's order value moved by its mix of orders or by their value."""
    from .operators import history, revenue
    return revenue.aov_change_drivers(history.order_history(_staged_orders(spark, data_dir)), _markets(spark, data_dir))


def _last_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).agg(F.to_date(F.max("ingested_at")).alias("day"))


def daily_sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's daily sales, with days far outside the four weeks before."""
    from .operators import markets
    return markets.daily_sales_alerts(_core_lines(spark, data_dir), _markets(spark, data_dir), _last_landing(spark, data_dir))


def market_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of months in which each market's revenue follows one trend."""
    from .operators import trends
    return trends.trend_segments(trends.monthly_series(
        _core_lines(spark, data_dir), _markets(spark, data_dir), _last_landing(spark, data_dir)))


def revenue_forecast_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue forecasts of markets, regions and the whole shop that add up."""
    from .operators import levels, markets
    return levels.forecast_levels(markets.sold_lines(
        _core_lines(spark, data_dir), _markets(spark, data_dir), _last_landing(spark, data_dir)))


def market_segment_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often chance in the orders would have given each market another growth label."""
    from .operators import confidence
    return confidence.segment_confidence(_core_lines(spark, data_dir))


# --- who buys where, and for how long ----------------------------------------------

def buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers that any two markets or quarters share, from the sketches in table ``buyer_records``."""
    from .operators import buyers, markets
    sold = markets.sold_lines(_core_lines(spark, data_dir), _markets(spark, data_dir), _last_landing(spark, data_dir))
    return buyers.buyer_overlap(materialize_table(buyers.buyer_records(sold), "buyer_records"))


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers of each market and first-purchase year stay active."""
    from .operators import survival
    o = _staged_orders(spark, data_dir)
    lifetimes = store(survival.customer_lifetimes(mart.order_history_features(o), periods.as_of_date(o)), "lifetimes")
    return survival.customer_survival(lifetimes, _markets(spark, data_dir))


# --- sharing and retention of raw lines --------------------------------------------

def publish_raw_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                       export_dir: str | None = None) -> DataFrame:
    """Write the raw lines of a random share of customers as CSV; return the files' rows."""
    from .operators import sharing
    from .session import scratch_dir
    from .sources.sinks import export_text_csv
    from .sources.tables import BUSINESS_COLUMNS, scan_transactions
    sample = sharing.sample_customers(_raw(spark, data_dir), fraction).select(*BUSINESS_COLUMNS)
    return scan_transactions(spark, export_text_csv(sample, export_dir or scratch_dir(spark, "raw-sample")), "csv")


def anonymize_lapsed_customers(spark: SparkSession, data_dir: str, idle_days: int = 730) -> DataFrame:
    """Store the raw lines without the ids of customers not seen for two years.

    Table ``retained_raw_lines`` is replaced in place, so no earlier version keeps
    the removed ids.
    """
    from .operators import sharing
    from .sources.sinks import replace_table
    return replace_table(sharing.remove_lapsed_ids(_raw(spark, data_dir), idle_days), "retained_raw_lines")


# --- incremental maintenance -------------------------------------------------------
# A job that is given the state_dir of earlier runs merges what has landed since.

def upsert_order_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Order table kept current by merging newly landed lines by order id."""
    from .plans import incremental
    return incremental.upsert_order_totals(_raw(spark, data_dir), state_dir or _stream_state(spark, "order-upserts"))


def incremental_summary_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monthly country summary kept current by restating only the months that new lines change."""
    from .plans import incremental
    return incremental.refresh_monthly_summary(_raw(spark, data_dir), state_dir or _stream_state(spark, "summary-refresh"))
