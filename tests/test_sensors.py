"""Sensor line parsing, secondary sorts and their file layout."""

from __future__ import annotations

import pytest

from tessera.plans import sensor_jobs

GOLDEN = [
    "2012, 01, 01, 5", "2012, 01, 02, 45", "2012, 01, 03, 35", "2012, 01, 04, 10",
    "2001, 11, 01, 46", "2001, 11, 02, 47", "2001, 11, 03, 48", "2001, 11, 04, 40",
    "2005, 08, 20, 50", "2005, 08, 21, 52", "2005, 08, 22, 38", "2005, 08, 23, 70",
]
# Made-up readings for the test: odd spacing, negative and large values, and
# deliberately malformed lines.
ODD = ["2012, 1, 05, -3", "2012 ,  01 ,  06 ,  1000", "2012, 01, 07, 10", "2012, 02, 30, 1", "2012, 01, 08, n/a", "", "2012, 01, 09", "2012, 01, 09, 1.5", ", 2012, 01, 10, 4,"]
SCHEMA = "line_id long, station_id long, line string"


def _dir(table_dir, lines):
    return table_dir(sensor_lines=([(i + 1, 100 + (i % 2), s) for i, s in enumerate(lines)], SCHEMA))


def test_golden_secondary_sort(spark, table_dir, tmp_path):
    d = _dir(table_dir, GOLDEN)
    got = dict(map(tuple, sensor_jobs.secondary_sort_job(spark, d, output_dir=str(tmp_path / "out")).collect()))
    assert got == {"2012-01": "5 10 35 45", "2001-11": "40 46 47 48", "2005-08": "38 50 52 70"}


def test_odd_lines(spark, table_dir, tmp_path):
    d = _dir(table_dir, GOLDEN + ODD)
    got = dict(map(tuple, sensor_jobs.secondary_sort_job(spark, d, output_dir=str(tmp_path / "out")).collect()))
    assert got["2012-01"] == "-3 4 5 10 10 35 45 1000"
    (run,) = list((tmp_path / "out").iterdir())
    quarantine = spark.read.parquet(str(run / "quarantine"))
    assert sorted(r["line"] for r in quarantine.collect()) == sorted(["2012, 02, 30, 1", "2012, 01, 08, n/a", "", "2012, 01, 09", "2012, 01, 09, 1.5"])
    files = sorted((run / "sorted").glob("part-*"))
    assert len(files) == 2
    months_per_file = [{line.split("\t")[0] for line in f.read_text().splitlines()} for f in files]
    assert not (months_per_file[0] & months_per_file[1])


def test_parse_records_and_quarantine(spark, table_dir, tmp_path):
    d = _dir(table_dir, GOLDEN + ODD)
    rows = sensor_jobs.parse_sensor_records(spark, d, output_dir=str(tmp_path / "out")).collect()
    assert len(rows) == len(GOLDEN) + 4
    first = [r for r in rows if r["line_id"] == len(GOLDEN) + 1][0]
    assert (first["year"], first["month"], first["day"], first["value"]) == (2012, 1, 5, -3)
    (run,) = list((tmp_path / "out").iterdir())
    bad = sensor_jobs.quarantined_lines(spark, str(run)).collect()
    assert len(bad) == 5


def test_secondary_sorted_layout(spark, table_dir, tmp_path):
    d = _dir(table_dir, GOLDEN + ODD + GOLDEN)
    rows = sensor_jobs.sensor_readings_secondary_sorted(spark, d, output_dir=str(tmp_path / "out"), partitions=3).collect()
    by_month: dict[str, list] = {}
    for r in rows:
        by_month.setdefault(r["year_month"], []).append((r["seq"], r["value"], r["line_id"]))
    for month, items in by_month.items():
        items.sort()
        assert [s for s, _, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v, _ in items] == sorted(v for _, v, _ in items)
    (run,) = list((tmp_path / "out").iterdir())
    seen: dict[str, str] = {}
    for f in run.glob("part-*.parquet"):
        part = spark.read.parquet(str(f)).collect()
        values = [(r["year_month"], r["value"], r["line_id"]) for r in part]
        assert values == sorted(values)
        for r in part:
            assert seen.setdefault(r["year_month"], f.name) == f.name


def test_station_months_merge_to_monthly_values(spark, table_dir, tmp_path):
    d = _dir(table_dir, GOLDEN + ODD)
    stations = sensor_jobs.station_month_values(spark, d).collect()
    merged: dict[str, list] = {}
    for r in stations:
        assert r["readings"] == sorted(r["readings"])
        merged.setdefault(r["year_month"], []).extend(r["readings"])
    monthly = dict(map(tuple, sensor_jobs.secondary_sort_job(spark, d, output_dir=str(tmp_path / "out2")).collect()))
    assert {m: " ".join(map(str, sorted(v))) for m, v in merged.items()} == monthly


def test_parse_records_without_invalid_or_valid_lines(spark, table_dir, tmp_path):
    only_valid = _dir(table_dir, GOLDEN)
    assert sensor_jobs.parse_sensor_records(spark, only_valid, output_dir=str(tmp_path / "a")).count() == len(GOLDEN)
    only_invalid = _dir(table_dir, ["n/a", ""])
    assert sensor_jobs.parse_sensor_records(spark, only_invalid, output_dir=str(tmp_path / "b")).count() == 0


def test_secondary_sort_reads_the_input_folder_of_the_session(spark, sf_small, tmp_path):
    with pytest.raises(ValueError):
        sensor_jobs.secondary_sort_job(spark)
    spark.conf.set("spark.tessera.inputRoot", sf_small)
    try:
        default = sensor_jobs.secondary_sort_job(spark).collect()
    finally:
        spark.conf.unset("spark.tessera.inputRoot")
    assert sorted(default) == sorted(sensor_jobs.secondary_sort_job(spark, sf_small, str(tmp_path / "out")).collect())
