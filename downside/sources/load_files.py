"""Headerless CSV price loads, one landed line per row: parse, check, quarantine.

A good line, after removing one trailing carriage return, splits on commas
into exactly three fields: a valid ``yyyy-mm-dd`` date, a non-empty ticker,
and a price in decimal or exponent form (``nan`` in any case reads as NaN).
Each line that fails gets the first failing check as its reason.  All checks
are built-in column expressions, so parsing runs in generated code inside
the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shapes of the accepted fields.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

PARSED_COLUMNS = ("date", "ticker", "adj_close", "file_name", "line_no")


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a ``reason`` (NULL for good lines)."""
    f = _fields(F.col("line"))
    out = lines.withColumn("_f", f).withColumns(
        {
            "_n": F.size("_f"),
            "_d": F.try_element_at("_f", F.lit(1)),
            "_t": F.try_element_at("_f", F.lit(2)),
            "_p": F.try_element_at("_f", F.lit(3)),
        }
    )
    parsed_date = F.when(F.col("_d").rlike(DATE_SHAPE), F.try_to_date("_d", "yyyy-MM-dd"))
    is_nan_text = F.lower("_p") == F.lit("nan")
    price = (
        F.when(is_nan_text, F.lit(float("nan")))
        .when(F.col("_p").rlike(NUMBER_SHAPE), F.col("_p").try_cast("double"))
    )
    out = out.withColumns({"date": parsed_date, "adj_close": price})
    reason = (
        F.when(F.col("_n") != 3, F.lit("field_count"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.length("_t") == 0, F.lit("empty_ticker"))
        .when(F.col("adj_close").isNull(), F.lit("bad_price"))
    )
    return out.withColumn("reason", reason).withColumn("ticker", F.col("_t")).drop("_f", "_n", "_d", "_t", "_p")


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def malformed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def last_lines(lines: DataFrame) -> DataFrame:
    """The last line number of each file."""
    return lines.groupBy("file_name").agg(F.max("line_no").alias("line_no"))


def file_summary(parsed: DataFrame) -> DataFrame:
    good = F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(good, F.lit(1))).alias("good"),
        F.count(F.when(~good, F.lit(1))).alias("bad"),
        F.min(F.when(good, F.col("date"))).alias("first_date"),
        F.max(F.when(good, F.col("date"))).alias("last_date"),
        F.countDistinct(F.when(good, F.col("ticker"))).alias("tickers"),
    )
