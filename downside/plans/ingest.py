"""Ingestion jobs: index pages, vendor batches, CSV loads, keyed merges, quality checks.

Jobs that must leave a table behind write it to the layer store (see
:mod:`downside.sources.store`) and return the stored rows; the others return
a DataFrame for the caller to act on.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downside.config import DEFAULT, RiskConfig
from downside.functions.columns import dots_to_dashes, is_finite_value
from downside.operators import adjustments, quality, staging
from downside.operators.joins import anti_join_keys, semi_join_keys
from downside.operators.modeling import with_one_row
from downside.plans import context
from downside.session import ship_library
from downside.sources import load_files, pages, tables, vendor
from downside.sources.store import LayerStore, input_bytes, input_fingerprint

AS_OF = "2020-01-01 00:00:00"

MOST_ADDITIONS = 100
"""Additions to the raw price table after which it is written anew in one piece."""


# -- index pages ----------------------------------------------------------------


def extract_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member symbols of each stored page, in table order, repeats kept."""
    return pages.extract_universe(tables.universe_pages(spark, tables_dir))


def universe_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct request tickers of the universe with the pages listing them."""
    return pages.universe_tickers(extract_universe(spark, tables_dir))


def page_extraction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored page: status, whether a member table was found, symbol counts, size."""
    return pages.page_extraction_report(tables.universe_pages(spark, tables_dir))


def membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each stock joined or left the index, as far as the stored pages tell."""
    return pages.membership_history(tables.universe_pages(spark, tables_dir))


# -- vendor batches -------------------------------------------------------------


def unpivot_vendor_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide vendor batches as one row per batch, bar date and symbol."""
    return vendor.unpivot_closes(tables.vendor_frames(spark, tables_dir))


def vendor_clean_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable long vendor closes with dashed tickers, all batches appended."""
    return vendor.clean_closes(tables.vendor_frames(spark, tables_dir))


def vendor_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor batch: deliveries, dates, symbols, failure and never-valued symbols."""
    return vendor.batch_report(tables.vendor_frames(spark, tables_dir))


def vendor_universe_prices(frames: DataFrame, members: DataFrame, start_date: str) -> DataFrame:
    """Universe members' usable closes from ``start_date`` on, in long form.

    A vendor symbol is kept when its dashed form equals a dashed universe
    symbol, ignoring case; the date filter and the close check run before
    the membership test, which is a size-checked broadcast semi-join.
    """
    long = vendor.unpivot_closes(frames.where(F.col("bar_date") >= F.lit(start_date).cast("timestamp_ntz")))
    usable = long.where(is_finite_value("adj_close")).select(
        "date", dots_to_dashes("ticker").alias("ticker"), "adj_close"
    )
    universe = members.select(F.upper(dots_to_dashes("symbol")).alias("u"))
    return semi_join_keys(usable, F.upper("ticker"), universe, "u")


def ingest_vendor_prices(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Build and store the raw price table from stored pages and vendor batches.

    The universe comes from the pages; failed batches (NULL arrays) drop
    out in the unpivot.  The table is replaced with the fixed three-column
    schema only when the result has rows: an empty result raises and leaves
    the previous table in place.  Universe size and rows written are stored
    beside it.
    """
    members = extract_universe(spark, tables_dir)
    prices = vendor_universe_prices(tables.vendor_frames(spark, tables_dir), members, cfg.start_date)
    prices = prices.select(*[F.col(f.name).cast(f.dataType) for f in tables.PRICES.fields])
    store = context.layer_store(spark, tables_dir)
    stored = store.replace_and_read(prices, "vendor_market_prices", allow_empty=False)
    report = with_one_row(
        members.agg(F.count(F.lit(1)).alias("n_tickers")), stored.agg(F.count(F.lit(1)).alias("n_rows"))
    )
    store.replace(report, "ingest_report")
    return stored


def ingest_all_prices(spark: SparkSession, tables_dir: str, store: LayerStore, cfg: RiskConfig = DEFAULT) -> str:
    """Bring vendor closes and good CSV lines into one raw price table; return its folder.

    The universe and the start date restrict the vendor rows alone.  Malformed
    lines go to the quarantine with a reason.  An empty result raises and
    leaves the previous table; unchanged input leaves everything as it is.
    """
    inputs = [tables.table_path(tables_dir, name) for name in ("universe_pages", "vendor_frames", "load_lines")]
    digest = input_fingerprint(spark, *inputs, extra=cfg.start_date)
    if not store.done_for("raw_market_prices", digest):
        parsed = _parsed(spark, tables_dir)
        version = f"{digest}.{uuid.uuid4().hex[:8]}"
        store.replace(load_files.last_lines(parsed), "loaded_files", version)
        store.replace(load_files.malformed_rows(parsed), "load_quarantine", version)
        members = extract_universe(spark, tables_dir)
        vendor_rows = vendor_universe_prices(tables.vendor_frames(spark, tables_dir), members, cfg.start_date)
        names = tables.PRICES.fieldNames()
        prices = vendor_rows.select(names).unionByName(load_files.good_rows(parsed).select(names))
        store.replace(prices, "raw_market_prices", version, allow_empty=False)
    return store.version_dir("raw_market_prices", store.current_version("raw_market_prices"))


def ingest_counts(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Universe size (member rows, repeats counted) and rows an ingestion produces."""
    members = extract_universe(spark, tables_dir)
    prices = vendor_universe_prices(tables.vendor_frames(spark, tables_dir), members, cfg.start_date)
    n_tickers = members.agg(F.count(F.lit(1)).alias("n_tickers"))
    n_rows = prices.agg(F.count(F.lit(1)).alias("n_rows"))
    return with_one_row(n_tickers, n_rows)


def scan_prices(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Raw prices of the current universe from the start date on.

    The date filter reaches the Parquet scan; universe membership ignores
    case but not white space, through a size-checked broadcast semi-join.
    """
    raw = tables.raw_prices(spark, tables_dir).where(
        (F.col("date") >= F.lit(cfg.start_date).cast("date")) & F.col("ticker").isNotNull()
    )
    universe = universe_tickers(spark, tables_dir).select(F.upper("ticker").alias("u"))
    return semi_join_keys(raw, F.upper("ticker"), universe, "u").select("date", "ticker", "adj_close")


# -- raw table layout and keyed merges ------------------------------------------


def layout_raw_prices(spark: SparkSession, tables_dir: str, task_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite the raw price table partitioned by year and clustered by ticker.

    Year folders let a date-range read skip whole years; within a year the
    rows are range-partitioned and sorted by (ticker, date), so Parquet
    row-group statistics let a one-ticker read skip most row groups.  The
    number of ranges grows with the table, one for each ``task_bytes`` of
    input, and is never under 64.  All five columns keep their fixed types; NULL dates go to the NULL-year
    folder.
    """
    raw = tables.raw_prices(spark, tables_dir)
    ranges = max(64, -(-input_bytes(spark, tables.table_path(tables_dir, "raw_prices")) // task_bytes))
    laid = (
        raw.withColumn("year", F.year("date"))
        .repartitionByRange(ranges, "year", "ticker")
        .sortWithinPartitions("year", "ticker", "date")
    )
    store = context.layer_store(spark, tables_dir)
    version = store.replace(laid, "raw_prices_by_year", partition_by=("year",))
    with_year = T.StructType(list(tables.RAW_PRICES.fields) + [T.StructField("year", T.IntegerType())])
    stored = spark.read.schema(with_year).parquet(
        store.version_dir("raw_prices_by_year", version)
    )
    return stored.select(*[f.name for f in tables.RAW_PRICES.fields])


def upsert_raw_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed raw rows into the keyed price table; the latest landing wins.

    The table is stored by year of the trading date.  A landing merges with
    the years that its rows fall into and writes those anew; a small list tells
    which version holds each year, and the others stay as they are.

    Input files already merged, told by path and change time and listed beside
    the table, are skipped.  A file that has grown since is read again as a
    whole; the merge is a max per key, so rows merged before change nothing.
    """
    store = context.layer_store(spark, tables_dir)
    version_of_file = F.concat_ws("@", "_metadata.file_path", F.col("_metadata.file_modification_time").cast("string"))
    landed = tables.raw_prices(spark, tables_dir).select("*", version_of_file.alias("input_file"))
    table, years, files = "raw_prices_keyed", "raw_prices_keyed_years", "raw_prices_keyed_inputs"
    applied = store.read(files) if store.current_version(files) else None
    # One row per input file: a small list, broadcast after a size check.
    new = landed if applied is None else anti_join_keys(landed, F.col("input_file"), applied, "input_file")
    held = {row.year: row.version for row in store.read(years).collect()} if store.current_version(years) else {}

    def stored(some: Iterable[int]) -> DataFrame:
        folders = [f"{store.version_dir(table, held[year])}/year={year}" for year in some if year in held]
        return spark.read.schema(staging.KEYED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], staging.KEYED_SCHEMA)

    touched = [row.year for row in staging.keyed_rows(new).select(F.year("date").alias("year")).distinct().collect()]
    if touched:
        version = uuid.uuid4().hex
        merged = staging.upsert_prices(new, stored(touched)).withColumn("year", F.year("date"))
        merged.hint("rebalance", "year").write.partitionBy("year").parquet(store.version_dir(table, version))
        held |= dict.fromkeys(touched, version)
        store.replace(spark.createDataFrame(sorted(held.items()), "year int, version string"), years)
    done = new.select("input_file").distinct()
    if applied is not None:
        done = done.unionByName(applied).distinct()
    if applied is None or touched:
        store.replace(done, files)
    return stored(held)


def as_of_prices(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The keyed price table as it stood at landing time ``as_of``."""
    return staging.prices_as_of(tables.raw_prices(spark, tables_dir), as_of)


def keyed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed price table computed from all landed rows, without storing it."""
    return staging.upsert_prices(tables.raw_prices(spark, tables_dir))


# -- quality --------------------------------------------------------------------


def price_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker key: rows, missing and bad prices, repeated keys, date range."""
    return quality.price_quality_report(tables.raw_prices(spark, tables_dir))


def duplicate_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged (date, ticker) keys occurring more than once."""
    return quality.duplicate_price_keys(context.staged(spark, tables_dir))


def price_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single bad ticks: keyed prices more than ten times off both neighbours."""
    return quality.price_spikes(tables.raw_prices(spark, tables_dir))


def late_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date, rows landed more than three days after their trading date."""
    return quality.late_price_rows(tables.raw_prices(spark, tables_dir))


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe members without prices and priced tickers outside the universe."""
    return quality.universe_coverage(universe_tickers(spark, tables_dir), tables.raw_prices(spark, tables_dir))


def vendor_raw_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor closes that differ from the keyed raw close by more than 0.1%."""
    return quality.vendor_raw_reconciliation(vendor_clean_closes(spark, tables_dir), keyed_prices(spark, tables_dir))


def vendor_adjustment_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a ticker's vendor closes are a steady multiple of its stored prices, with the factor."""
    ship_library(spark)
    stored = quality.clean_prices(tables.raw_prices(spark, tables_dir))
    return adjustments.adjustment_periods(unpivot_vendor_closes(spark, tables_dir), stored)


def rebase_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the table of continuous price series: vendor prices, and stored ones carried to the vendor's adjustment.

    An empty result raises and leaves the previous table in place.
    """
    ship_library(spark)
    closes, stored = unpivot_vendor_closes(spark, tables_dir), quality.clean_prices(tables.raw_prices(spark, tables_dir))
    rebased = adjustments.rebased_prices(closes, stored, adjustments.adjustment_periods(closes, stored))
    return context.layer_store(spark, tables_dir).replace_and_read(rebased, "rebased_prices", allow_empty=False)


# -- CSV loads ------------------------------------------------------------------


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_files.parsed_lines(tables.load_lines(spark, tables_dir))


def add_loads(store: LayerStore, good: DataFrame, malformed: DataFrame) -> None:
    """Add parsed CSV lines to the raw price table and to the quarantine, each line once.

    The table ``loaded_files`` beside them tells how far each file is loaded.
    Lines up to there are skipped, so files that land again add nothing.  Only
    new rows are written.  All three tables share the names of their versions,
    and the raw table's, which is written last, tells which ones count: a load that stopped
    part-way is made again as a whole.
    """
    names = ("loaded_files", "load_quarantine", "raw_market_prices")
    current = store.current_version(names[-1])
    reached = load_files.last_lines(good.select("file_name", "line_no").unionAll(malformed.select("file_name", "line_no")))
    if current:
        loaded = load_files.last_lines(store.read(names[0], current)).withColumnRenamed("line_no", "_loaded")

        def unseen(rows: DataFrame) -> DataFrame:
            return rows.join(loaded, "file_name", "left").where("_loaded IS NULL OR line_no > _loaded").select(rows.columns)

        good, malformed, reached = unseen(good), unseen(malformed), unseen(reached)
        if reached.isEmpty():
            return
    version = uuid.uuid4().hex
    prices = good.select(*[F.col(f.name).cast(f.dataType) for f in tables.PRICES.fields])
    for name, rows in zip(names, (reached, malformed, prices)):
        store.add(rows, name, version)
    if current and current.count(",") + 2 > MOST_ADDITIONS:
        everything, whole = store.current_version(names[-1]), uuid.uuid4().hex
        for name in names:
            store.replace(store.read(name, everything), name, whole)


def load_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed CSV lines; store good rows and quarantined lines; return the good rows.

    New good rows are added to the raw price table that layers can be built
    from, with its three columns, and new malformed lines to the quarantine (see
    :func:`add_loads`).  Returned are the good rows of all landed lines, with
    the file and line that they came from.
    """
    parsed = _parsed(spark, tables_dir).cache()
    try:
        good = load_files.good_rows(parsed)
        add_loads(context.ingested_store(spark, tables_dir), good, load_files.malformed_rows(parsed))
        return good
    finally:
        parsed.unpersist()


def malformed_load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV load lines that do not parse, with the first failing check."""
    return load_files.malformed_rows(_parsed(spark, tables_dir))


def load_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV file: lines, good and bad lines, date range, tickers."""
    return load_files.file_summary(_parsed(spark, tables_dir))

