"""Products made of the whole history: the public hourly archive, storms, and hours recovered or filled from neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import CALENDAR_COLUMNS, MEASURES, RAW_FIELDS, SENTINELS
from gustline.operators import archive, ingest, quality, recovery, storms
from gustline.operators.joins import bounded_side
from gustline.operators.lookups import measure_specs
from gustline.operators.neighbours import fill_from_nearest
from gustline.plans.quality_control import quality_controlled
from gustline.plans.store import Store
from gustline.session import materialize
from gustline.sources.sinks import write_by_year
from gustline.sources.tables import TableSet


def publish_hourly_archive(spark: SparkSession, tables_dir: str, years: Sequence[int] | None = None) -> DataFrame:
    """Write the public hourly archive of ``years`` (all when None), leaving other years as they are; return those built.

    Every station hour ever recorded has a row, also where a one-minute rain record shares its first fields. Three lists
    name the blank measures: missing, not collected, or removed by the range check.
    """
    tables, store = TableSet(spark, tables_dir), Store.for_tables(spark, tables_dir)
    lines = tables.logger_lines if years is None else ingest.lines_of_year(tables.logger_lines, years)
    rows = archive.archive_rows(archive.hourly_records(lines), tables.calibrations, measure_specs(tables.measures))
    write_by_year(rows, store.path("hourly_archive"), years)
    return store.read("hourly_archive", years).select(*archive.ARCHIVE_COLUMNS)


def fill_gaps_from_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each value of the archive that was lost, the value of the nearest station that has one for that hour.

    What a station never collects is no gap, and measures without a valid range are not estimated.
    """
    tables = TableSet(spark, tables_dir)
    measures = [s.variable for s in measure_specs(tables.measures) if s.checked]
    lost = F.array_intersect(F.concat("missing", "out_of_range"), F.array(*map(F.lit, measures)))
    hours = publish_hourly_archive(spark, tables_dir).where("dt is not null").select("sta", "dt", *measures, lost.alias("gaps"))
    return fill_from_nearest(hours, tables.stations, measures)


def storm_events(spark: SparkSession, tables_dir: str, dry_hours: int = 6) -> DataFrame:
    """Storms of every station over its whole history, from the one-minute rain records as recorded."""
    lines = ingest.lines_of_year(TableSet(spark, tables_dir).logger_lines, None)
    records = materialize(ingest.dedup_exact(ingest.parse_logger_lines(lines)), "records")
    return storms.storms(storms.rain_minutes(ingest.rain_rows(records)), dry_hours)


def recover_lost_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the checked hourly table of all years with the hours added that it lacks and garbled lines hold; return those.

    Only keys are shuffled to find the hours; the few lines that hold them are then parsed again for their measures.
    """
    tables, store = TableSet(spark, tables_dir), Store.for_tables(spark, tables_dir)
    x4 = F.col("x4")
    on_hour = x4.isNull() | x4.isin(*SENTINELS) | (x4.between(100, 2400) & (x4 % 100 == 0))
    parsed = ingest.parse_logger_lines(tables.logger_lines, carry=(*recovery.COPY, *recovery.PLACE)).where(~ingest.is_rain_shape() & on_hour)
    keys = materialize(parsed.select(*recovery.COPY, *recovery.PLACE, "x1", "x3", "x4", recovery.dated_hour().alias("dated")), "line_keys")
    checked = materialize(quality_controlled(tables), "checked_hours")
    lost = materialize(recovery.hours_by_place(keys).join(checked.select("sta", "dt"), ["sta", "dt"], "left_anti"), "lost_hours")
    lines = tables.logger_lines.join(bounded_side(lost.select("line_id")), "line_id", "left_semi")
    placed = ingest.parse_logger_lines(lines).join(bounded_side(lost), "line_id")
    own = {"x1": F.col("sta"), "x2": F.year("dt"), "x3": F.dayofyear("dt"), "x4": (F.hour("dt") + 1) * 100}
    records = placed.select("line_id", *[own[x].cast("double").alias(x) if x in own else x for x in RAW_FIELDS])
    hourly = ingest.hourly_columns(ingest.calibrate(ingest.fill_missing(records), tables.calibrations))
    found = materialize(quality.mask_to_null(quality.add_calendar(hourly), measure_specs(tables.measures)), "recovered_hours")
    write_by_year(checked.select(*CALENDAR_COLUMNS, *MEASURES).unionByName(found), store.path("hourly_recovered"))
    return found.join(lost, ["sta", "dt"]).select("sta", "dt", "line_id", *MEASURES)
