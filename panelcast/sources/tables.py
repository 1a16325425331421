"""Fixed schemas of the input tables and a reader that applies them.

Reading with a declared schema (never inference) keeps column types stable across deliveries and
lets Spark push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("num_sold", T.DoubleType()),
])

SALES_HORIZON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("product", T.StringType()),
])

HOLIDAY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("nth", T.IntegerType()),
    T.StructField("offset_days", T.IntegerType()),
    T.StructField("date", T.DateType()),
])

HORIZON_ACTUALS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("num_sold", T.DoubleType()),
    T.StructField("board", T.StringType()),
])

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "sales_history": SALES_HISTORY_SCHEMA,
    "sales_horizon": SALES_HORIZON_SCHEMA,
    "horizon_actuals": HORIZON_ACTUALS_SCHEMA,
    "holiday_rules": HOLIDAY_RULES_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the panel's tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def data_fingerprint(spark: SparkSession, tables_dir: str, tables: list[str], extra: dict) -> str:
    """Hash of the input files' paths, sizes and modification times plus job settings."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)  # partitions may be nested
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    parts.append(json.dumps(extra, sort_keys=True))
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's folder as a stream of Parquet deliveries, with the same fixed schema.

    Every file or folder of part files named ``<name>*.parquet`` is input, also those delivered later.
    A micro-batch takes all new files, or ``max_files_per_trigger``.
    """
    stream = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(f"{tables_dir}/{name}*.parquet")


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of one of the tables (header line, empty field = missing) with its fixed schema.

    ``path`` may be a file or a folder of part files. Dates are ``yyyy-MM-dd``; a value that does not
    fit the schema fails the read rather than becoming NULL silently.
    """
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").csv(path))
