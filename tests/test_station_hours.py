"""The line of each station hour is found while lines are still text, and every row is moved only once."""

import datetime as dt

from gustline.operators import aggregates, ingest
from gustline.operators.neighbours import monthly_bias

MEASURED = ",".join(["1.5"] * 23)

#: Made-up lines: a repeated hour, one with the first fields of a rain record, a late measure, and values that are no numbers.
LINES = [
    (1, f"7,2024,5,100,2,{MEASURED}"),
    (2, f"7,2024,5,100,3,{MEASURED}"),
    (3, "7,2024,5,200,0.1"),
    (4, f"7,2024,5,200,0.1,{MEASURED}"),
    (5, f"7,2024,5,200,0.2,{MEASURED}"),
    (6, "7,2024,5,300,NA,,,,,1d,4"),
    (7, "7,2024,5,400,1,,1d,NAN,Infinity"),
    (8, f"7,2024,5,530,2,{MEASURED}"),
    (9, f"NA,2024,5,600,2,{MEASURED}"),
    (10, f"7,2024,5, 700 ,2,{MEASURED},9,9"),
]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[0]


def test_first_line_of_each_hour_in_one_shuffle(spark, capsys):
    keyed = ingest.keyed_lines(spark.createDataFrame(LINES, "line_id bigint, line string"))
    assert sorted(r.line_id for r in ingest.distinct_rain(keyed).collect()) == [3, 7]
    first = ingest.first_hourly_lines(keyed, ingest.distinct_rain(keyed))
    assert sorted(r.line_id for r in first.collect()) == [1, 5, 6, 10]
    assert plan_of(first, capsys).count("Exchange hashpartitioning") == 1


def test_a_plain_line_reads_as_any_other(spark):
    fields = "1.,.5,-2e3,1e999, 4 ,1 2,+,,1.2.3,e5,7"
    lines = spark.createDataFrame([(1, fields), (2, fields + ",NA")], "line_id bigint, line string")
    plain, other = ingest.parse_fields(lines).drop("field_count").orderBy("line_id").collect()
    assert plain[1:] == other[1:] and plain[1:12] == (1.0, 0.5, -2000.0, None, 4.0, None, None, None, None, None, 7.0)


def test_summaries_with_sketches_meet_by_station(spark, capsys):
    rows = spark.createDataFrame([(k % 3, float(k)) for k in range(30)], "sta bigint, bar double")
    found = aggregates.station_measure_stats(rows, ["bar"], approx=True)
    assert "partial_percentile_approx" not in plan_of(found, capsys).split("Exchange")[-1]
    assert sorted((r.sta, r.n, r.min, r.max) for r in found.collect()) == [(k, 10, float(k), 27.0 + k) for k in range(3)]


def test_hours_are_not_copied_for_each_neighbour(spark, capsys):
    stations = spark.createDataFrame([(k, 35.0, -106.0 - k / 10) for k in range(1, 5)], "station_id bigint, latitude double, longitude double")
    values = {1: 10.0, 2: 4.0, 3: 6.0, 4: None}
    hours = spark.createDataFrame([(k, dt.datetime(2024, 5, 1, h), v) for k, v in values.items() for h in range(3)], "sta bigint, dt timestamp_ntz, airt double")
    found = monthly_bias(hours, stations, ["airt"], 2)
    assert "explode" not in plan_of(found, capsys)
    assert sorted(found.collect()) == [(1, "airt", 2024, 5, 3, 5.0), (2, "airt", 2024, 5, 3, -4.0), (3, "airt", 2024, 5, 3, 2.0)]
