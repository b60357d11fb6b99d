"""Quality-control job: the processed hourly table to the range-checked tables and the error log.

:func:`quality_controlled` is the lazy plan (no writes) used by the reports;
:func:`run_quality_control` is the job that reads the stored hourly table and
writes the null-masked table, the sentinel-kept table, the error log and the
pressure statistics, each partitioned by year so that one year can be rebuilt
on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import CALENDAR_COLUMNS, HOURLY_KEY_COLUMNS, MEASURES
from gustline.operators import aggregates, quality
from gustline.operators.lookups import measure_specs
from gustline.plans.raw_processing import (
    DEFAULT_YEAR,
    _read_years,
    _year_list,
    _year_tag,
    raw_stages,
    run_raw_processing,
)
from gustline.plans.store import Store
from gustline.session import materialize
from gustline.sources.sinks import write_by_year, write_table, write_text_export
from gustline.sources.tables import TableSet


def hourly_calendar_plan(tables: TableSet, year: int | None, only_keys: DataFrame | None = None) -> DataFrame:
    """The processed hourly table of ``year`` (every year when None) with its calendar block."""
    return quality.add_calendar(raw_stages(tables, year, only_keys).hourly_raw)


def quality_controlled(tables: TableSet, year: int | None = None, only_keys: DataFrame | None = None) -> DataFrame:
    """Range-checked hourly table with sentinels and out-of-range values null (lazy, nothing written)."""
    return quality.mask_to_null(hourly_calendar_plan(tables, year, only_keys), measure_specs(tables.measures))


def run_quality_control(tables: TableSet, store: Store, year: int | Sequence[int] | None) -> None:
    """Write the quality-controlled tables of ``year`` (every stored year when None) from the stored hourly table.

    The stored table is read with exact repeats dropped (it may also hold rows
    loaded from elsewhere). Each output is a narrow projection of it.
    """
    specs = measure_specs(tables.measures)
    calendar = quality.add_calendar(without_repeats(_read_years(store, "hourly_raw", year)))
    write_by_year(quality.mask_to_null(calendar, specs), store.path("hourly_filtered"), _year_list(year))
    write_by_year(quality.mask_keep_sentinels(calendar, specs), store.path("hourly_filtered_sentinels"), _year_list(year))
    write_by_year(quality.error_log(calendar, specs), store.path("error_log"), _year_list(year))
    qc = _read_years(store, "hourly_filtered", year)
    write_table(
        aggregates.station_variable_summary(qc, "bar"),
        store.path(f"run_log/station_pressure_{_year_tag(_year_list(year))}"),
    )


def without_repeats(hourly: DataFrame) -> DataFrame:
    """A stored hourly table without exact repeats.

    Repeats share their station hour, so the keys alone tell whether there are any; only then are whole rows compared.
    """
    most = hourly.groupBy(*HOURLY_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).agg(F.max("rows")).first()[0]
    return materialize(hourly.distinct(), "hourly") if most and most > 1 else hourly


def _qc_columns(df: DataFrame) -> DataFrame:
    return df.select(*CALENDAR_COLUMNS, *MEASURES)


# ---------------------------------------------------------------------------
# Runnable queries over a landing folder: (spark, tables_dir, ...) -> DataFrame
# ---------------------------------------------------------------------------


def hourly_calendar(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's processed hourly table with hour, date, timestamp and calendar parts."""
    return hourly_calendar_plan(TableSet(spark, tables_dir), year)


def quality_control_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run raw processing and quality control for one year; return the null-masked table written."""
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    run_raw_processing(tables, store, year)
    run_quality_control(tables, store, year)
    return _qc_columns(_read_years(store, "hourly_filtered", year))


def backfill_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the processed and quality-controlled tables of every year in the raw lines."""
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    run_raw_processing(tables, store, None)
    run_quality_control(tables, store, None)
    return _qc_columns(store.read("hourly_filtered"))


def filtered_with_sentinels(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's range-checked table with out-of-range values as -999 and sentinels kept; written by year."""
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    table = quality.mask_keep_sentinels(hourly_calendar_plan(tables, year), measure_specs(tables.measures))
    write_by_year(table, store.path("hourly_filtered_sentinels"), [year])
    return _qc_columns(_read_years(store, "hourly_filtered_sentinels", year))


def error_log(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every missing, not-collected or out-of-range cell of the year, with its three flags."""
    tables = TableSet(spark, tables_dir)
    return quality.error_log(hourly_calendar_plan(tables, year), measure_specs(tables.measures))


def hourly_long(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's hourly table as one row per station hour and measure."""
    return quality.to_long(hourly_calendar_plan(TableSet(spark, tables_dir), year))


def pivot_long_to_wide(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mask long rows and spread them back to the wide sentinel-kept table."""
    tables = TableSet(spark, tables_dir)
    long = quality.mask_long(quality.to_long(hourly_calendar_plan(tables, year)), measure_specs(tables.measures))
    return quality.long_to_wide(long)


def variable_series(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    variable: str = "bar",
    exclude_stations: Sequence[int] = (),
) -> DataFrame:
    """Time series of one measure per station for outlier review, leaving out some stations."""
    if variable not in MEASURES:
        raise ValueError(f"unknown measure {variable!r}")
    qc = quality_controlled(TableSet(spark, tables_dir), year)
    rows = qc.where(F.col("dt").isNotNull())
    if exclude_stations:
        rows = rows.where(~F.col("sta").isin(*[int(s) for s in exclude_stations]))
    return rows.select("sta", "dt", F.col(variable).alias("value"))


def hourly_wind_components(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """East and north components of the hourly vector mean wind."""
    return aggregates.wind_components(quality_controlled(TableSet(spark, tables_dir), year))


def station_stats(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per-station min, max, median and mean barometric pressure for the year."""
    return aggregates.station_variable_summary(quality_controlled(TableSet(spark, tables_dir), year), "bar")


def station_variable_stats(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per-station count, min, max, median and mean of every measure for the year."""
    return aggregates.station_measure_stats(quality_controlled(TableSet(spark, tables_dir), year))


def station_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station measure summary over every year, with approximate medians."""
    return aggregates.station_measure_stats(quality_controlled(TableSet(spark, tables_dir), None), approx=True)


def profile_columns(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per-measure range, exact quartiles, mean and null count of the year's checked table."""
    return aggregates.profile_columns(quality_controlled(TableSet(spark, tables_dir), year))


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-measure profile over every year, with approximate quartiles."""
    return aggregates.profile_columns(quality_controlled(TableSet(spark, tables_dir), None), approx=True)


def export_filtered_csv(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the year's null-masked and sentinel-kept tables as text (NA for null); return the former."""
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    specs = measure_specs(tables.measures)
    calendar = materialize(hourly_calendar_plan(tables, year), "calendar")
    write_text_export(quality.mask_to_null(calendar, specs), store.path("export/hourly_filtered"), ("sta", "dt"), years=[year])
    write_text_export(
        quality.mask_keep_sentinels(calendar, specs), store.path("export/hourly_filtered_sentinels"), ("sta", "dt"), years=[year]
    )
    return quality.mask_to_null(calendar, specs)
