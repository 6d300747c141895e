"""Landing raw purchase CSV files into the raw lines table.

Files are picked up by a Structured Streaming file source: its source log
records which files were taken, so every file is appended exactly once, and
a stopped landing restarts from its checkpoint without losing or repeating
files.  Every business column is read as text with a fixed schema, spaces
and empty strings kept, so that the cleaning rules see exactly what arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import setting
from .tables import BUSINESS_COLUMNS, CSV_OPTIONS

# Landing files carry the six business columns and each line's landing time.
LANDING_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [T.StructField("ingested_at", T.StringType(), True)])

LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LOOKUPS_PER_CORE = 4
# Characters that the CSV parser reads at a time.  It makes this buffer for every file, and by default it holds a million.
BUFFERED_CHARS = 1 << 16


def read_landing_stream(spark: SparkSession, landing_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw lines under ``landing_root`` (any depth)."""
    reader = (spark.readStream.schema(LANDING_CSV_SCHEMA)
              .options(**CSV_OPTIONS, inputBufferSize=BUFFERED_CHARS)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = landing_root.rstrip("/")
    stream = reader.csv(root)
    relative = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?\Q" + root + r"/\E", "")
    return stream.select(*BUSINESS_COLUMNS, relative.alias("source_file"),
                         F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))


def land_raw_lines(spark: SparkSession, landing_root: str, table_path: str,
                   checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every not-yet-landed CSV file under ``landing_root`` to ``table_path``.

    Spark looks up folders and files in a task each, up to 10,000.  A feed of many small
    files would spend most of its time on starting them, so a few tasks share them.
    """
    tasks = LOOKUPS_PER_CORE * spark.sparkContext.defaultParallelism
    with setting(spark, LOOKUP_TASKS, str(tasks)):
        query = (read_landing_stream(spark, landing_root, max_files_per_trigger)
                 .writeStream.format("parquet")
                 .option("path", table_path)
                 .option("checkpointLocation", checkpoint_path)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    return spark.read.parquet(table_path)
