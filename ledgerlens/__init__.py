"""ledgerlens: transaction and revenue-growth analytics on Apache Spark.

Raw purchase lines are cleaned under two rule sets (``core`` and ``mart``),
rolled up into orders and customers, and summarised into monthly KPIs and
year-to-date-aligned year-over-year growth per market.  Every operator is a
DataFrame-to-DataFrame transformation built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["session"]
