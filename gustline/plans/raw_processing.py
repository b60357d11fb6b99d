"""Raw processing job: logger lines to the hourly table of one year (or of every year).

:func:`raw_stages` declares the whole chain once - parse, exact dedup, year
filter, rain split, fill, calibration, key check, first row per key and the
on-the-hour filter - and every audit reads the stage it needs from it, so the
plans share their scans and shuffles. :func:`run_raw_processing` is the job
that writes the outputs.

Each function with the signature ``(spark, tables_dir, ...)`` at the bottom is
one runnable query over a landing folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.config import HOURLY_FIELDS, RAW_FIELDS
from gustline.functions.calendar import date_from_day_of_year
from gustline.functions.numbers import is_whole
from gustline.operators import ingest
from gustline.operators.joins import bounded_side
from gustline.operators.lookups import MeasureSpec, measure_specs
from gustline.plans.store import Store
from gustline.session import materialize
from gustline.sources.sinks import write_by_year, write_headerless_csv, write_quarantine, write_table
from gustline.sources.tables import TableSet

DEFAULT_YEAR = 2024


@dataclass
class RawStages:
    """Every stage of the raw-processing chain for one year (``year=None``: every year)."""

    lines: DataFrame
    calibrations: DataFrame
    year: int | None = None
    records: DataFrame | None = None  # the year's de-duplicated records, when already materialised
    only_keys: DataFrame | None = None  # raw key values (x1, x2[, x3]) to keep; every record when None

    @cached_property
    def parsed(self) -> DataFrame:
        return ingest.parse_logger_lines(self.lines)

    @cached_property
    def deduplicated(self) -> DataFrame:
        """Distinct records of every year."""
        return ingest.dedup_exact(self.parsed)

    @cached_property
    def in_year(self) -> DataFrame:
        """The year's de-duplicated records, materialised once in the checkpoint folder.

        Lines are first kept by their year field alone and, when ``only_keys``
        is given, by station, year and day, before they are parsed: every later
        rule groups or matches on keys that include those, so this gives
        exactly their rows of the full run. Both sides of the rain split and
        every later stage read the materialised copy, so each line is parsed
        and de-duplicated once per plan.
        """
        if self.records is not None:
            return self.records
        lines = ingest.lines_of_year(self.lines, self.year)
        if self.only_keys is not None:
            lines = ingest.lines_of_keys(lines, self.only_keys)
        return materialize(ingest.dedup_exact(ingest.parse_logger_lines(lines)), "records")

    @cached_property
    def rain(self) -> DataFrame:
        return ingest.rain_rows(self.in_year)

    @cached_property
    def hourly_split(self) -> DataFrame:
        """Hourly rows left after the rain split, before the fill and the key check."""
        return ingest.split_hourly(self.in_year)

    @cached_property
    def lost_in_split(self) -> DataFrame:
        return ingest.split_lost(self.in_year)

    @cached_property
    def calibrated(self) -> DataFrame:
        return ingest.calibrate(ingest.fill_missing(self.hourly_split), self.calibrations)

    @cached_property
    def valid_keys(self) -> DataFrame:
        return self.calibrated.where(ingest.valid_keys_condition())

    @cached_property
    def rejected_keys(self) -> DataFrame:
        return self.calibrated.where(~ingest.valid_keys_condition())

    @cached_property
    def first_per_key(self) -> DataFrame:
        return ingest.first_per_key(self.valid_keys)

    @cached_property
    def on_the_hour(self) -> DataFrame:
        return self.first_per_key.where(ingest.on_the_hour_condition())

    @cached_property
    def off_the_hour(self) -> DataFrame:
        return self.first_per_key.where(~ingest.on_the_hour_condition())

    @cached_property
    def hourly_raw(self) -> DataFrame:
        """The processed hourly table: unique station hours, calibrated, no nulls.

        Without stored records, each hour's line is found before any line is parsed in full.
        """
        if self.records is not None:
            return ingest.hourly_columns(self.on_the_hour)
        lines = self.lines if self.year is None else ingest.lines_of_year(self.lines, self.year)
        if self.only_keys is not None:
            lines = ingest.lines_of_keys(lines, self.only_keys)
        keyed = ingest.keyed_lines(lines, self.year)
        return hourly_from_lines(ingest.first_hourly_lines(keyed, ingest.distinct_rain(keyed)), self.calibrations)


def hourly_from_lines(first: DataFrame, calibrations: DataFrame) -> DataFrame:
    """The hourly table from the one line of each station hour."""
    return ingest.hourly_columns(ingest.calibrate(ingest.fill_missing(ingest.parse_fields(first)), calibrations))


def raw_stages(tables: TableSet, year: int | None, only_keys: DataFrame | None = None) -> RawStages:
    return RawStages(tables.logger_lines, tables.calibrations, year, only_keys=only_keys)


def _int_key(c: str):
    x = F.col(c)
    return F.when(is_whole(x), x)


def rain_table(rain: DataFrame) -> DataFrame:
    """One-minute rain records: integer keys (null when null or not whole) and the uncalibrated rain."""
    return rain.select(
        "line_id",
        _int_key("x1").try_cast("bigint").alias("sta"),
        _int_key("x2").try_cast("int").alias("year"),
        _int_key("x3").try_cast("int").alias("day"),
        _int_key("x4").try_cast("int").alias("time"),
        F.col("x5").alias("ppt"),
    )


def headerless_columns(hourly_raw: DataFrame) -> DataFrame:
    """The hourly table without the battery and pan columns (26 columns)."""
    return hourly_raw.drop("bat", "pan")


def stage_counts(stages: RawStages) -> DataFrame:
    """Rows after each stage, in one plan so the shared scan and shuffles run once."""

    def counted(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

    parts = [
        counted("parsed", stages.lines),
        counted("deduplicated", stages.deduplicated),
        counted("in_year", stages.in_year),
        counted("rain", stages.rain),
        counted("hourly", stages.hourly_split),
        counted("valid_keys", stages.valid_keys),
        counted("first_per_key", stages.first_per_key),
        counted("on_the_hour", stages.on_the_hour),
    ]
    return reduce(DataFrame.unionByName, parts)


def split_balance(stages: RawStages) -> DataFrame:
    """One row: all rows of the year, rain rows, hourly rows after the split, and whether they add up."""
    counts = stages.in_year.select(
        F.lit(1).alias("all_one"),
        ingest.is_rain_shape().cast("int").alias("rain_one"),
    ).agg(F.count("all_one").alias("all_rows"), F.sum("rain_one").alias("rain_rows"))
    hourly = stages.hourly_split.agg(F.count(F.lit(1)).alias("hourly_rows"))
    return counts.crossJoin(hourly).select(
        "all_rows",
        F.coalesce("rain_rows", F.lit(0)).cast("bigint").alias("rain_rows"),
        "hourly_rows",
        (F.col("all_rows") == F.coalesce("rain_rows", F.lit(0)) + F.col("hourly_rows")).alias("balanced"),
    )


def duplicate_keys(stages: RawStages) -> DataFrame:
    """Station hours held by two or more rows that passed the key check, and the row kept."""
    return (
        stages.valid_keys.groupBy(*ingest.HOURLY_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("line_id").alias("kept_line_id"))
        .where(F.col("rows") >= 2)
        .select(
            F.col("x1").cast("bigint").alias("sta"),
            F.col("x2").cast("int").alias("year"),
            F.col("x3").cast("int").alias("day"),
            F.col("x4").cast("int").alias("time"),
            "rows",
            "kept_line_id",
        )
    )


def dedup_counts(parsed: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Rows before and after the exact de-duplication, and the copies removed."""
    before = parsed.agg(F.count(F.lit(1)).alias("rows_before"))
    after = deduplicated.agg(F.count(F.lit(1)).alias("rows_after"))
    return before.crossJoin(after).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed")
    )


def malformed_reason() -> Column:
    """Why a parsed line is malformed: its field count is no known layout, or a key field is missing or not whole; else null."""
    keys_ok = is_whole(F.col("x1")) & is_whole(F.col("x2")) & is_whole(F.col("x3")) & is_whole(F.col("x4"))
    return F.when(~F.col("field_count").isin(5, 27, 28), F.lit("field_count")).when(~keys_ok, F.lit("key"))


def malformed(parsed: DataFrame) -> DataFrame:
    """Malformed lines with the reason."""
    return parsed.select("line_id", "file_name", "field_count", malformed_reason().alias("reason")).where(F.col("reason").isNotNull())


@dataclass
class RawOutputs:
    """Paths of the tables a raw-processing run writes."""

    hourly: str
    rain: str
    missing_log: str
    not_collected_log: str
    headerless: str
    rejected_keys: str
    stage_counts: str
    split_balance: str


def run_raw_processing(tables: TableSet, store: Store, year: int | Sequence[int] | None) -> RawOutputs:
    """Write the hourly, rain, sentinel-log and headerless tables of ``year`` (a year, several, or every year).

    Only lines of those years are parsed, so a year costs what the year holds.
    Their distinct records are labelled with the stage each reaches and stored
    once: all tables, counts and the reconciliation are read from the labels. The run log counts the lines and records of the years built.
    """
    specs = measure_specs(tables.measures)
    years = _year_list(year)
    read = Observation("parsed")
    parsed = ingest.parse_logger_lines(ingest.lines_of_year(tables.logger_lines, years)).observe(read, F.count(F.lit(1)).alias("rows"))
    staged = materialize(ingest.label_stages(parsed), "stages")
    tag = _year_tag(years)
    out = RawOutputs(
        hourly=store.path("hourly_raw"),
        rain=store.path("rain_raw"),
        missing_log=store.path("missing_log"),
        not_collected_log=store.path("not_collected_log"),
        headerless=store.path("hourly_headerless"),
        rejected_keys=store.path(f"quarantine_rejected_keys_{tag}"),
        stage_counts=store.path(f"run_log/stage_counts_{tag}"),
        split_balance=store.path(f"run_log/split_balance_{tag}"),
    )

    def reached(stage: str) -> DataFrame:
        return staged.where(F.col("stage") == stage).drop("stage")

    write_by_year(ingest.hourly_columns(ingest.calibrate(ingest.fill_missing(reached("hourly")), tables.calibrations)), out.hourly, years)
    write_by_year(rain_table(reached("rain")), out.rain, years)
    hourly = _read_years(store, "hourly_raw", year)
    write_by_year(ingest.missing_log(hourly, specs), out.missing_log, years)
    write_by_year(ingest.not_collected_log(hourly, specs), out.not_collected_log, years)
    write_headerless_csv(headerless_columns(hourly), out.headerless, ("sta", "day", "time"), years)
    write_quarantine(rejected_rows(ingest.fill_missing(reached("rejected"))), out.rejected_keys)
    counts = dict(staged.groupBy("stage").count().collect())
    write_table(run_counts(tables.spark, read.get["rows"], counts), out.stage_counts)
    write_table(run_balance(tables.spark, counts), out.split_balance)
    return out


#: The labels of records that are still there after each stage.
AFTER_STAGE = {
    "deduplicated": ("rain", "lost", "rejected", "repeated", "off_hour", "hourly"),
    "in_year": ("rain", "lost", "rejected", "repeated", "off_hour", "hourly"),
    "rain": ("rain",),
    "hourly": ("rejected", "repeated", "off_hour", "hourly"),
    "valid_keys": ("repeated", "off_hour", "hourly"),
    "first_per_key": ("off_hour", "hourly"),
    "on_the_hour": ("hourly",),
}


def rows_after(counts: dict[str, int], stage: str) -> int:
    return sum(counts.get(label, 0) for label in AFTER_STAGE[stage])


def run_counts(spark: SparkSession, parsed_rows: int, counts: dict[str, int]) -> DataFrame:
    """Rows after each stage of a run, from the number of records per label."""
    return spark.createDataFrame([("parsed", parsed_rows), *((stage, rows_after(counts, stage)) for stage in AFTER_STAGE)], "stage string, rows bigint")


def run_balance(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Whether rain rows and hourly rows account for all records of a run."""
    every, rain, hourly = (rows_after(counts, stage) for stage in ("in_year", "rain", "hourly"))
    return spark.createDataFrame([(every, rain, hourly, every == rain + hourly)], "all_rows bigint, rain_rows bigint, hourly_rows bigint, balanced boolean")


def _year_list(year: int | Sequence[int] | None) -> list[int] | None:
    if year is None:
        return None
    if isinstance(year, int):
        return [year]
    return sorted({int(y) for y in year})


def _year_tag(years: list[int] | None) -> str:
    return "all" if years is None else "-".join(str(y) for y in years)


def _read_years(store: Store, table: str, year: int | Sequence[int] | None) -> DataFrame:
    """A stored year-partitioned table, pruned to the given year(s)."""
    return store.read(table, _year_list(year))


def rejected_rows(rejected: DataFrame) -> DataFrame:
    return rejected.select(
        "line_id", F.col("x1").alias("sta"), F.col("x3").alias("day"), F.col("x4").alias("time")
    )


def hourly_order(df: DataFrame) -> DataFrame:
    """Hourly table columns in their fixed order: keys first, then the 24 measures."""
    return df.select("sta", "year", "day", "time", *[c for c in df.columns if c not in ("sta", "year", "day", "time")])


# ---------------------------------------------------------------------------
# Runnable queries over a landing folder: (spark, tables_dir, ...) -> DataFrame
# ---------------------------------------------------------------------------


def parse_logger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logger line as 28 positional numeric fields plus its field count.

    Query listeners find the number of lines longer than that in the metric ``parsed_lines``.
    """
    long_lines = F.count(F.when(F.col("field_count") > HOURLY_FIELDS, True)).alias("long_lines")
    return ingest.parse_logger_lines(TableSet(spark, tables_dir).logger_lines).observe("parsed_lines", long_lines)


def dedup_exact_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parsed records, each with the earliest line that carried it."""
    return raw_stages(TableSet(spark, tables_dir), None).deduplicated


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many parsed records were exact repeats."""
    stages = raw_stages(TableSet(spark, tables_dir), None)
    return dedup_counts(stages.parsed, stages.deduplicated)


def rain_records(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's one-minute rain records; also written to the store, partitioned by year."""
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    write_by_year(rain_table(raw_stages(tables, year).rain), store.path("rain_raw"), [year])
    return _read_years(store, "rain_raw", year).select("line_id", "sta", "year", "day", "time", "ppt")


def split_lost_rows(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hourly-looking records that the rain split removes."""
    return raw_stages(TableSet(spark, tables_dir), year).lost_in_split.select("line_id", *RAW_FIELDS[:5])


def split_reconciliation(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Whether rain rows plus hourly rows account for every record of the year."""
    return split_balance(raw_stages(TableSet(spark, tables_dir), year))


def rejected_key_rows(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hourly rows dropped by the key check; written to a quarantine table."""
    store = Store.for_tables(spark, tables_dir)
    path = store.path(f"quarantine_rejected_keys_{year}")
    return write_quarantine(rejected_rows(raw_stages(TableSet(spark, tables_dir), year).rejected_keys), path)


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Station hours delivered more than once, with the number of rows and the line kept."""
    return duplicate_keys(raw_stages(TableSet(spark, tables_dir), year))


def off_hour_rows(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """First-per-key rows dropped because their time is not on the hour."""
    return raw_stages(TableSet(spark, tables_dir), year).off_the_hour.select(
        "line_id",
        F.col("x1").cast("bigint").alias("sta"),
        F.col("x2").cast("int").alias("year"),
        F.col("x3").cast("int").alias("day"),
        F.col("x4").cast("int").alias("time"),
    )


def process_raw_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run the raw-processing job for one year and return the hourly table it wrote."""
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    run_raw_processing(tables, store, year)
    return hourly_order(_read_years(store, "hourly_raw", year))


def missing_value_log(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cells of the year's hourly table equal to -999; written to the store."""
    return _sentinel_log_job(spark, tables_dir, year, "missing_log", ingest.missing_log)


def not_collected_log(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cells of the year's hourly table equal to -888; written to the store."""
    return _sentinel_log_job(spark, tables_dir, year, "not_collected_log", ingest.not_collected_log)


def _sentinel_log_job(spark, tables_dir, year, table, build) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    specs: list[MeasureSpec] = measure_specs(tables.measures)
    write_by_year(build(raw_stages(tables, year).hourly_raw, specs), store.path(table), [year])
    return _read_years(store, table, year).select(
        "sta", "year", "day", "time", "variable", "value", "variable_name"
    )


def headerless_export(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's hourly table without battery and pan, written as headerless text."""
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    table = headerless_columns(raw_stages(tables, year).hourly_raw)
    write_headerless_csv(table, store.path("hourly_headerless"), ("sta", "day", "time"), [year])
    return table


def count_by_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Records per year before the year filter; rain and hourly rows of ``year`` after the split."""
    stages = raw_stages(TableSet(spark, tables_dir), year)
    x2 = F.col("x2")
    all_years = stages.deduplicated.groupBy(F.when(is_whole(x2), x2).try_cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    rain = stages.rain.agg(F.count(F.lit(1)).alias("rows"))
    hourly = stages.hourly_split.agg(F.count(F.lit(1)).alias("rows"))
    return (
        all_years.select(F.lit("all").alias("stage"), "year", "rows")
        .unionByName(rain.select(F.lit("rain").alias("stage"), F.lit(year).cast("int").alias("year"), "rows"))
        .unionByName(hourly.select(F.lit("hourly").alias("stage"), F.lit(year).cast("int").alias("year"), "rows"))
    )


def count_by_station(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Records per station in ``year``, before and after the rain records are removed."""
    stages = raw_stages(TableSet(spark, tables_dir), year)
    x1 = F.col("x1")
    sta = F.when(is_whole(x1), x1).try_cast("bigint").alias("sta")

    def counted(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy(sta).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "sta", "rows")

    return counted(stages.in_year, "in_year").unionByName(counted(stages.hourly_split, "hourly"))


def time_frequency(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows per time value before and after the on-the-hour filter."""
    stages = raw_stages(TableSet(spark, tables_dir), year)

    def counted(df: DataFrame, stage: str) -> DataFrame:
        return (
            df.groupBy(F.col("x4").cast("int").alias("time"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(stage).alias("stage"), "time", "rows")
        )

    return counted(stages.first_per_key, "before").unionByName(counted(stages.on_the_hour, "after"))


def stage_row_counts(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows after each stage of the raw-processing job."""
    return stage_counts(raw_stages(TableSet(spark, tables_dir), year))


def layout_mismatches(parsed: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly lines whose field count disagrees with the station's record layout on their date.

    A 27-field line is a mismatch before the station's switch day (or at a
    station that never switched, or an unknown one); a 28-field line after
    it. On the switch day both layouts are accepted. Lines whose station, year
    or day is not whole, or whose date does not exist, are left out.
    """
    keys_ok = is_whole(F.col("x1")) & is_whole(F.col("x2")) & is_whole(F.col("x3"))
    hourly = parsed.where(F.col("field_count").isin(27, 28) & keys_ok).select(
        "line_id",
        F.col("x1").try_cast("bigint").alias("sta"),
        date_from_day_of_year(F.col("x2").try_cast("int"), F.col("x3").try_cast("int")).alias("date"),
        "field_count",
    ).where(F.col("date").isNotNull())
    layouts = stations.select(F.col("station_id").alias("sta"), "short_layout_since")
    since = F.col("short_layout_since")
    mismatch = F.when(
        F.col("field_count") == 27, since.isNull() | (F.col("date") < since)
    ).otherwise(F.col("date") > since)
    return (
        hourly.join(bounded_side(layouts), "sta", "left")
        .where(F.coalesce(mismatch, F.lit(False)))
        .select("line_id", "sta", "date", "field_count", "short_layout_since")
    )


def layout_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly lines whose field count disagrees with the station's layout; written to a quarantine table."""
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    path = store.path("quarantine_layout_mismatch")
    return write_quarantine(layout_mismatches(ingest.parse_logger_lines(tables.logger_lines), tables.stations), path)


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose shape or key fields cannot be read; written to a quarantine table."""
    store = Store.for_tables(spark, tables_dir)
    path = store.path("quarantine_malformed")
    return write_quarantine(malformed(ingest.parse_logger_lines(TableSet(spark, tables_dir).logger_lines)), path)
