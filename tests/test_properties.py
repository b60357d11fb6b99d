"""Properties of the operators: independence from partitioning, idempotence, route agreement, round trips."""

import os

from compare import compare
from pyspark.sql import functions as F

from gustline.operators import ingest, quality
from gustline.operators.lookups import measure_specs
from gustline.plans import quality_control, raw_processing
from gustline.sources.tables import TableSet, read_logger_files, read_text_export


def test_dedup_ignores_partitioning_and_is_idempotent(spark, data_root):
    lines = TableSet(spark, os.path.join(data_root, "sf0.001")).logger_lines
    one = ingest.dedup_exact(ingest.parse_logger_lines(lines.coalesce(1))).toPandas()
    many = ingest.dedup_exact(ingest.parse_logger_lines(lines.repartition(7))).toPandas()
    assert compare(one, many) == []
    parsed = ingest.parse_logger_lines(lines)
    once = ingest.dedup_exact(parsed)
    again = ingest.dedup_exact(once.select("line_id", *[F.col(c) for c in once.columns[1:]]))
    assert once.count() == again.count()


def test_a_test_of_parsed_fields_does_not_split_the_line_again(spark, data_root, capsys):
    tables = TableSet(spark, os.path.join(data_root, "sf0.001"))
    raw_processing.layout_mismatches(ingest.parse_logger_lines(tables.logger_lines), tables.stations).explain()
    ingest.lines_of_year(tables.logger_lines, None).explain()
    tests = [step for step in capsys.readouterr().out.splitlines() if "- Filter" in step or " Filter " in step]
    assert tests and not any("split(" in step for step in tests)


def test_long_route_equals_wide_route(spark, data_root):
    tables = TableSet(spark, os.path.join(data_root, "sf0.001"))
    specs = measure_specs(tables.measures)
    calendar = quality_control.hourly_calendar_plan(tables, 2024)
    wide = quality.mask_keep_sentinels(calendar, specs).toPandas()
    long = quality.long_to_wide(quality.mask_long(quality.to_long(calendar), specs)).toPandas()
    assert compare(wide, long[wide.columns]) == []
    nulled = quality.sentinels_to_null(quality.mask_keep_sentinels(calendar, specs)).toPandas()
    assert compare(quality.mask_to_null(calendar, specs).toPandas(), nulled) == []


def test_parse_rules(spark):
    # Made-up lines covering spacing, junk, exponents, overflow and long and short records.
    lines = spark.createDataFrame(
        [(0, "a.dat", 1, None, " 1 ,NA,nan,-INF,1.2.3,*,,1e2,-999,+5,.5,7.,1e999,ERR,\t3\t"),
         (1, "a.dat", 2, None, "1,2,3,4,5"),
         (2, "a.dat", 3, None, ",".join(str(i) for i in range(1, 31)))],
        "line_id bigint, file_name string, line_no bigint, fetched_at timestamp_ntz, line string",
    )
    rows = {r.line_id: r for r in ingest.parse_logger_lines(lines).collect()}
    r = rows[0]
    assert r.field_count == 15
    assert [r[f"x{i}"] for i in range(1, 16)] == [
        1.0, None, None, None, None, None, None, 100.0, -999.0, 5.0, 0.5, 7.0, None, None, 3.0
    ]
    assert rows[1].field_count == 5 and rows[1].x5 == 5.0 and rows[1].x6 is None
    assert rows[2].field_count == 30 and rows[2].x28 == 28.0


def test_raw_file_scan_numbers_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    for name, n in (("met1.dat", 5), ("met2.dat", 3)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join(f"{name[3]},2024,1,{100 * (i + 1)},1\n" for i in range(n)))
    scanned = read_logger_files(spark, folder).toPandas()
    assert sorted(scanned.line_id) == list(range(8))
    for name, n in (("met1.dat", 5), ("met2.dat", 3)):
        part = scanned[scanned.file_name == name].sort_values("line_id")
        assert list(part.line_no) == list(range(1, n + 1))
        assert list(part.line) == [f"{name[3]},2024,1,{100 * (i + 1)},1" for i in range(n)]


def test_text_export_round_trip(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    expected = quality_control.export_filtered_csv(spark, tables_dir, 2024)
    from gustline.plans.store import Store

    path = Store.for_tables(spark, tables_dir).path("export/hourly_filtered")
    back = read_text_export(spark, path, expected.schema).where("year = 2024")
    assert compare(back.toPandas(), expected.toPandas()) == []


def test_rebuilding_one_year_leaves_others(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    all_years = quality_control.backfill_all_years(spark, tables_dir)
    before = all_years.where("year <> 2024").toPandas()
    quality_control.quality_control_year(spark, tables_dir, 2024)
    from gustline.plans.store import Store

    after = Store.for_tables(spark, tables_dir).read("hourly_filtered").where("year <> 2024")
    assert compare(after.select(*before.columns).toPandas(), before) == []
    assert raw_processing.process_raw_year(spark, tables_dir, 2024).count() > 0


def test_preview_is_ordered_top_rows(spark, data_root):
    from gustline.operators.aggregates import preview

    lines = TableSet(spark, os.path.join(data_root, "sf0.001")).logger_lines
    got = [r.line_id for r in preview(lines, ["line_id"]).collect()]
    assert got == sorted(r.line_id for r in lines.select("line_id").collect())[:6]
