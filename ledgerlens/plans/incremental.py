"""Incremental maintenance of result tables as raw lines keep landing.

Each run applies whatever has landed since the last one, be it an hour, part of
a day or a backlog of years, as one commit, and records it in a commit log:

* a run that finds nothing new changes nothing;
* a stopped run leaves no commit, and the next one starts from the last, and
  overwrites what the stopped one wrote;
* what is new is told by the lines themselves, not by their landing date, so a
  file that turns up late is never skipped, and a run may be given all lines
  again or only those that have landed since.

Lines already counted are never counted again.  An order is the merger of what
each commit added to it.  The monthly summary depends on global amount fences and
on each customer's first line, so a commit finds the lines and customers for
which these have changed, and recomputes only the months they are in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import calendar as cal
from ..functions import labels
from ..functions.ratios import ratio
from ..operators import cleaning, quartiles
from ..session import stage
from ..streaming.batch_store import BatchStore

LINE_KEY = cleaning.LINE_COLUMNS
MONEY = T.DecimalType(28, 2)


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


def _last_commit(spark: SparkSession, log: BatchStore) -> int:
    row = log.read(spark).agg(F.max("batch_id")).first()
    return -1 if row[0] is None else int(row[0])


def _not_in(df: DataFrame, stored: DataFrame, columns) -> DataFrame:
    """Rows of ``df`` that ``stored`` has not, with NULL equal to NULL."""
    return df.join(stored, reduce(Column.__and__, [df[c].eqNullSafe(stored[c]) for c in columns]), "left_anti")


# --- orders ---------------------------------------------------------------------

ORDER_LOG = _columns(lines=T.LongType())
SEEN = _columns(transaction_id=T.StringType(), user_id=T.StringType(), country=T.StringType(), transaction_date=T.DateType(),
                amount=T.DecimalType(18, 2), payment_method=T.StringType(), ingested_at=T.TimestampNTZType())
ORDERS = _columns(transaction_id=T.StringType(), user_id=T.StringType(), country=T.StringType(), payment_method=T.StringType(),
                  transaction_date=T.DateType(), order_amount=MONEY, lines=T.LongType(), last_ingested_at=T.TimestampNTZType())


def _merged(parts: DataFrame) -> DataFrame:
    """One row per order from what several commits have added to it."""
    return parts.groupBy("transaction_id").agg(
        *[F.min(c).alias(c) for c in ("user_id", "country", "payment_method", "transaction_date")],
        F.sum("order_amount").cast(MONEY).alias("order_amount"), F.sum("lines").alias("lines"),
        F.max("last_ingested_at").alias("last_ingested_at"))


def upsert_order_totals(raw: DataFrame, state_dir: str) -> DataFrame:
    """Merge the mart lines that no earlier run counted into an order table keyed by transaction_id.

    Lines count under the untrimmed rules without an outlier fence; a line that
    landed again is counted once, at its earliest landing in that run.  A commit
    writes only the orders that it adds to.
    """
    spark = raw.sparkSession
    log, seen, orders = (BatchStore(f"{state_dir}/{name}", schema)
                         for name, schema in (("commits", ORDER_LOG), ("seen", SEEN), ("orders", ORDERS)))
    commit = _last_commit(spark, log) + 1
    std = cleaning.standardize_text_ids(raw, keep=("ingested_at",))
    valid = cleaning.filter_positive_amounts(cleaning.filter_date_floor(std))
    firsts = valid.groupBy(*LINE_KEY).agg(F.min("ingested_at").alias("ingested_at"))
    seen.write(_not_in(firsts, seen.read(spark, before=commit), LINE_KEY), commit)
    new = seen.read(spark).where(F.col("batch_id") == commit)
    if not new.isEmpty():
        orders.write(_merged(new.withColumnsRenamed({"amount": "order_amount", "ingested_at": "last_ingested_at"})
                             .withColumn("lines", F.lit(1))), commit)
        log.write(new.agg(F.count("*").alias("lines")), commit)
        commit += 1
    return _merged(orders.read(spark, before=commit))


# --- monthly summary ----------------------------------------------------------------

LINES = _columns(transaction_id=T.LongType(), user_id=T.LongType(), country=T.StringType(), date_text=T.StringType(),
                 amount=T.DecimalType(18, 2), payment_method=T.StringType(), transaction_date=T.DateType())
AMOUNTS = _columns(amount=T.DecimalType(18, 2), lines=T.LongType())
FENCE = T.DecimalType(20, 3)
SUMMARY_LOG = _columns(lines=T.LongType(), lower_bound=FENCE, upper_bound=FENCE)
MONTH = ["country", "year_month"]
MONTHS = _columns(country=T.StringType(), year_month=T.StringType(), lines=T.LongType(), orders=T.LongType(), users=T.LongType(),
                  revenue=MONEY, low_lines=T.LongType(), first_lines=T.LongType())
RESTATED = T.StructType(MONTHS.fields + [T.StructField("change", T.StringType())])


def _month() -> Column:
    """The country and month of a line as one value, in which NULL equals NULL."""
    return F.struct("country", cal.year_month(F.col("transaction_date")).alias("year_month")).alias("month")


def _moved_firsts(lines: DataFrame, users: DataFrame) -> DataFrame:
    """(month, moved): how many of the users' first lines have come to a month (or left it, below 0)."""
    line = F.struct("transaction_date", "transaction_id", "amount", "country", "payment_method")
    firsts = (lines.join(users, F.struct("user_id") == F.col("user"), "left_semi").groupBy("user_id")
              .agg(F.min(F.when(F.col("was_counted"), line)).alias("before"), F.min(F.when(F.col("counts"), line)).alias("now"))
              .select(F.inline(F.array(F.struct(F.col("before").alias("line"), F.lit(-1).alias("moved")),
                                       F.struct(F.col("now").alias("line"), F.lit(1).alias("moved"))))))
    return (firsts.where(F.col("line").isNotNull()).select("line.country", "line.transaction_date", "moved")
            .groupBy(_month()).agg(F.sum("moved").alias("moved")).where(F.col("moved") != 0))


def refresh_monthly_summary(raw: DataFrame, state_dir: str) -> DataFrame:
    """Bring the monthly country summary up to date with the lines that have landed since the last run.

    New lines move the global amount fences, so that some older lines begin or cease
    to count.  The customers of all these lines are looked up, as the first line of
    each is the one that isn't returning.  Months that hold any of these lines are
    counted anew, those that only gain or lose first lines are corrected, and all
    others stay.  Each commit logs the months that it restates with the kind of change.
    """
    spark = raw.sparkSession
    log, stored, amounts, restated = (BatchStore(f"{state_dir}/{name}", schema) for name, schema in (
        ("commits", SUMMARY_LOG), ("lines", LINES), ("amounts", AMOUNTS), ("restated", RESTATED)))
    commit = _last_commit(spark, log) + 1
    typed = cleaning.dedup_exact(cleaning.standardize_numeric_ids(raw)).withColumn("date_text", F.col("transaction_date_raw"))
    valid = cleaning.filter_positive_amounts(cleaning.filter_valid_dates(typed))
    stored.write(_not_in(valid, stored.read(spark, before=commit), [c for c in LINES.fieldNames() if c != "transaction_date"]), commit)
    is_new = F.col("batch_id") == commit
    new = stored.read(spark).where(is_new)
    if not new.isEmpty():
        amounts.write(new.groupBy("amount").agg(F.count("*").alias("lines")), commit)
        fences = quartiles.quartiles_lower(amounts.read(spark, before=commit + 1), count_col="lines")
        low, high = quartiles.fence_values(fences, "lower_bound", "upper_bound")
        last = log.read(spark).where(F.col("batch_id") == commit - 1).first()
        was_counted = ~is_new & quartiles.within(last["lower_bound"], last["upper_bound"]) if last else F.lit(False)
        lines = stored.read(spark, before=commit + 1).withColumns({"was_counted": was_counted, "counts": quartiles.within(low, high)})
        changed = lines.where(F.col("was_counted") != F.col("counts"))
        touched = stage(changed.select(_month()).distinct())
        users = changed.select(F.struct("user_id").alias("user")).distinct()
        moved = stage(_moved_firsts(lines, users))

        counted = (lines.where("counts").withColumn("month", _month()).join(touched, "month", "left_semi").groupBy("month").agg(
            F.count("*").alias("lines"), F.count_distinct("transaction_id").alias("orders"), F.count_distinct("user_id").alias("users"),
            F.sum("amount").cast(MONEY).alias("revenue"), F.sum(labels.low_value_flag(F.col("amount"))).alias("low_lines")))
        before = restated_months(restated.read(spark, before=commit)).withColumn("month", F.struct(*MONTH)).drop(*MONTH)
        figures = [c for c in MONTHS.fieldNames() if c not in MONTH]
        stays = before.join(touched, "month", "left_anti").join(moved, "month", "left_semi").select("month", *figures[:-1])
        firsts = before.select("month", F.col("first_lines").alias("moved")).union(moved).groupBy("month").agg(F.sum("moved").alias("first_lines"))
        known = before.select("month", F.struct(*figures).alias("known"))
        fresh = counted.unionByName(stays).join(firsts, "month", "left").fillna(0, ["first_lines"])
        change = (fresh.select("month", F.struct(*[F.col(c).cast(MONTHS[c].dataType).alias(c) for c in figures]).alias("now"))
                  .join(known, "month", "left").where(F.col("known").isNull() | (F.col("known") != F.col("now")))
                  .select("month.*", "now.*", F.when(F.col("known").isNull(), "insert").otherwise("update").alias("change")))
        gone = (before.join(touched, "month", "left_semi").join(counted, "month", "left_anti")
                .select("month.*", *figures, F.lit("delete").alias("change")))
        restated.write(change.unionByName(gone), commit)
        log.write(new.agg(F.count("*").alias("lines")).withColumns({
            "lower_bound": F.lit(low).cast(FENCE), "upper_bound": F.lit(high).cast(FENCE)}), commit)
        commit += 1
    months = restated_months(restated.read(spark, before=commit))
    revenue, returning = F.col("revenue"), F.col("lines") - F.col("first_lines")
    return months.select(
        "country", F.substring("year_month", 1, 4).cast("int").alias("year"), "year_month", "orders", "users",
        revenue.cast("double").alias("revenue"), ratio(revenue, F.col("orders")).alias("AOV"),
        ratio(revenue, F.col("users")).alias("revenue_per_user"), ratio(returning, F.col("lines")).alias("returning_order_share"),
        ratio(F.col("low_lines"), F.col("lines")).alias("low_value_order_share"))


def restated_months(log: DataFrame) -> DataFrame:
    """The months as last restated, without those that have been deleted."""
    figures = F.struct("batch_id", "change", *[c for c in MONTHS.fieldNames() if c not in MONTH])
    last = log.groupBy(F.struct(*MONTH).alias("month")).agg(F.max_by(figures, "batch_id").alias("last"))
    return last.where(F.col("last.change") != "delete").select("month.*", "last.*").drop("batch_id", "change")
