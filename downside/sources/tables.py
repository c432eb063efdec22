"""Fixed schemas of the landed tables and readers for them.

Every landed table is one Parquet dataset ``<folder>/<name>.parquet``.  The
readers pass an explicit schema, so a file written with a drifting type fails
at read time instead of deep inside a job, and no schema inference runs.
Landing times are wall-clock values without a zone (``timestamp_ntz``), so
no session time zone ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_PRICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The three-column price table that loads produce and staging reads.
PRICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

UNIVERSE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

VENDOR_FRAMES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("bar_date", T.TimestampNTZType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
        T.StructField("close", T.ArrayType(T.DoubleType())),
        T.StructField("open", T.ArrayType(T.DoubleType())),
        T.StructField("high", T.ArrayType(T.DoubleType())),
        T.StructField("low", T.ArrayType(T.DoubleType())),
        T.StructField("volume", T.ArrayType(T.LongType())),
    ]
)

LOAD_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "raw_prices": RAW_PRICES,
    "universe_pages": UNIVERSE_PAGES,
    "vendor_frames": VENDOR_FRAMES,
    "load_lines": LOAD_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def raw_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_prices")


def universe_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "universe_pages")


def vendor_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_frames")


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_lines")
