"""Sums, correlation and sampling estimates: goldens, edge cases and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import hashing
from tessera.operators import records, stats
from tessera.plans import number_jobs, stats_jobs

NUMBER_LINES = [
    "2 5 34 34 57 23 567 2 7389 482 689 4 9027 239 282 923 834 4 84 832 2388 ",
    "23 2 234 645 4223 354 6 23 6 334 23 5 73 43 23 642",
    "23 23 ",
    "23 23 456 867",
    "23 43 65 45 23",
]
NUMBER_SCHEMA = "line_id long, line string"


def test_golden_sum(spark, table_dir, tmp_path):
    d = table_dir(number_lines=([(i, s) for i, s in enumerate(NUMBER_LINES)], NUMBER_SCHEMA))
    out = str(tmp_path / "out")
    assert number_jobs.number_sum_job(spark, d, output_dir=out).first()["total"] == 32174
    (run,) = list((tmp_path / "out").iterdir())
    written = "".join(p.read_text() for p in run.glob("part-*"))
    assert written == "sum\t32174\n"


def test_sum_edge_cases(spark, table_dir):
    lines = ["", "  -5  7", "2147483647 2147483647", "   "]
    d = table_dir(number_lines=([(i, s) for i, s in enumerate(lines)], NUMBER_SCHEMA))
    assert number_jobs.number_total(spark, d).first()["total"] == 2 + 2 * 2147483647
    tokens = number_jobs.parse_number_tokens(spark, d).orderBy("line_id", "pos").collect()
    assert [(r["line_id"], r["pos"], r["value"]) for r in tokens] == [(1, 1, -5), (1, 2, 7), (2, 1, 2147483647), (2, 2, 2147483647)]
    empty = table_dir(number_lines=([(1, ""), (2, " ")], NUMBER_SCHEMA))
    assert number_jobs.number_total(spark, empty).first()["total"] is None


# Made-up malformed number lines for the test.
@pytest.mark.parametrize("bad", ["12 x 3", "1.5", "1,000", "--3", "99999999999999999999"])
def test_non_integer_token_fails(spark, bad):
    df = spark.createDataFrame([(1, bad)], NUMBER_SCHEMA)
    with pytest.raises(Exception):
        records.space_separated_integers(df).collect()


def test_sum_above(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 10, 50, 5)], "value long")
    assert stats.sum_above(df, "value", 5).first()["total"] == 60
    assert stats.sum_above(df, "value", 100).first()["total"] is None


CORR_X = [4, 21, 2, 11, 14, 2, 6]
CORR_Y = [70, 63, 82, 65, 61, 74, 84]


def _obs(spark, rows):
    return spark.createDataFrame(rows, "obs_id long, series string, x double, y double")


def test_pearson_golden(spark):
    df = _obs(spark, [(i + 1, "S", float(x), float(y)) for i, (x, y) in enumerate(zip(CORR_X, CORR_Y))])
    row = stats.pearson(df, "x", "y").first()
    assert row["n"] == 7
    assert row["r"] == pytest.approx(-0.7424088940638148, abs=1e-12)
    assert row["mean_x"] == pytest.approx(60 / 7) and row["mean_y"] == pytest.approx(499 / 7)
    assert (row["sum_xx"], row["sum_yy"], row["sum_xy"]) == (818.0, 36071.0, 3988.0)
    swapped = stats.pearson(df, "y", "x").first()["r"]
    assert swapped == pytest.approx(row["r"], abs=1e-15)


def test_pearson_undefined_cases_are_null(spark):
    rows = [
        (1, "const", 3.0, 1.0), (2, "const", 3.0, 2.0), (3, "const", 3.0, 5.0),
        (4, "single", 1.0, 2.0),
        (5, "halfnull", None, 1.0), (6, "halfnull", 2.0, None),
        (7, "ok", 1.0, 2.0), (8, "ok", 2.0, 4.5), (9, "ok", None, 9.0), (10, "ok", 0.5, None),
    ]
    got = {r["series"]: (r["n"], r["r"]) for r in stats.pearson(_obs(spark, rows), "x", "y", by=("series",)).collect()}
    assert got["const"] == (3, None)
    assert got["single"] == (1, None)
    assert got["halfnull"] == (0, None)
    assert got["ok"][0] == 2 and got["ok"][1] == pytest.approx(1.0)


def test_column_means_skip_nulls_per_column(spark):
    df = _obs(spark, [(1, "s", 1.0, None), (2, "s", 3.0, 4.0), (3, "s", None, 8.0)])
    got = {r["name"]: (r["n"], r["mean"]) for r in stats.column_means(df, ["x", "y"]).collect()}
    assert got == {"x": (2, 2.0), "y": (2, 6.0)}


def test_moment_sums_add_up_over_series(spark, sf_small):
    per_series = stats_jobs.moment_sums_by_series(spark, sf_small)
    summed = per_series.agg(*[F.sum(c).alias(c) for c in ("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")]).first()
    pooled = stats.moment_sums(spark.read.parquet(f"{sf_small}/observations.parquet"), "x", "y").first()
    for c in ("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"):
        assert summed[c] == pytest.approx(pooled[c], rel=1e-9)


def test_pearson_job_writes_three_outputs(spark, sf_small, tmp_path):
    row = stats_jobs.pearson_job(spark, sf_small, output_dir=str(tmp_path / "out")).first()
    (run,) = list((tmp_path / "out").iterdir())
    assert {p.name for p in run.iterdir()} >= {"means", "moments", "corr"}
    assert -1.0 <= row["r"] <= 1.0


def test_sampled_counter_bounds(spark):
    df = spark.range(100_000).withColumnRenamed("id", "event_id")
    keep = hashing.keep_one_in_power_of_two(3, 42, F.col("event_id"))
    est = stats.sampled_count(df, keep, 3).first()["estimate"]
    assert est % 8 == 0
    assert abs(est - 100_000) <= 6 * math.sqrt(7 * 100_000)
    assert stats.sampled_count(df.repartition(7), keep, 3).first()["estimate"] == est


def test_sample_draws_are_uniform(spark):
    df = spark.range(200_000)
    u = df.select(hashing.uniform(42, F.col("id"), F.lit(0)).alias("u"))
    row = u.agg(F.min("u").alias("lo"), F.max("u").alias("hi"), F.avg("u").alias("m")).first()
    assert 0.0 <= row["lo"] and row["hi"] < 1.0
    assert row["m"] == pytest.approx(0.5, abs=0.01)


def test_pi_estimate_within_bound(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    row = stats_jobs.hit_ratio_pi_estimate(spark, data_dir).first()
    n = row["n"]
    edits = spark.read.parquet(f"{data_dir}/edit_events.parquet")
    repeats = n - edits.select("event_id").distinct().count()
    assert n == edits.count()
    assert abs(row["pi_estimate"] - math.pi) <= 6 * math.sqrt(math.pi * (4 - math.pi) / n) + 4 * repeats / n
    assert stats_jobs.hit_ratio_pi_estimate(spark, data_dir).first()["hits"] == row["hits"]


def test_sampled_count_by_user_bounds(spark, odd_dir):
    est = {r["user_name"]: r["estimate"] for r in stats_jobs.sampled_count_by_user(spark, odd_dir).collect()}
    edits = spark.read.parquet(f"{odd_dir}/edit_events.parquet")
    per_user = edits.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("event_id").alias("d")).collect()
    for r in per_user:
        e = est.get(r["user_name"], 0)
        assert e % 8 == 0
        assert abs(e - r["n"]) <= 6 * math.sqrt(7 * r["n"]) + 8 * (r["n"] - r["d"])
    assert None in est or all(r["user_name"] is not None for r in per_user)


def test_union_sum_adds_per_key(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "word string, count long")
    b = spark.createDataFrame([("x", 5), ("z", 7), ("x", 1)], "word string, count long")
    got = dict(map(tuple, stats.union_sum([a, b], "word", "count").collect()))
    assert got == {"x": 7, "y": 2, "z": 7}


def test_parse_records_by_position(spark):
    from pyspark.sql import types as T

    lines = spark.createDataFrame([("1, 4.0,  70",), (" 2 ,21,63, extra",), ("3",)], "line string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    got = [tuple(r) for r in records.parse_records(lines, schema).orderBy("id").collect()]
    assert got == [(1, 4.0, 70.0), (2, 21.0, 63.0), (3, None, None)]
    with pytest.raises(Exception):
        records.parse_records(spark.createDataFrame([("x, 1",)], "line string"), schema).collect()


def test_sum_numbers(spark):
    lines = spark.createDataFrame([(s,) for s in NUMBER_LINES], "line string")
    assert stats.sum_numbers(lines).first()["total"] == 32174


def test_sampled_counter_on_the_edit_table(spark, odd_dir):
    est = stats_jobs.sampled_counter_job(spark, odd_dir).first()["estimate"]
    edits = spark.read.parquet(f"{odd_dir}/edit_events.parquet")
    n, distinct = edits.count(), edits.select("event_id").distinct().count()
    assert est % 8 == 0
    assert abs(est - n) <= 6 * math.sqrt(7 * n) + 8 * (n - distinct)


def test_constant_column_has_no_correlation_however_it_is_partitioned(spark):
    df = spark.range(0, 1003, 1, 3).select(F.lit(2.9).alias("x"), (F.col("id") * 1.7).alias("y"), (F.col("id") % 2).alias("s"))
    assert stats.pearson(df, "x", "y").first()["r"] is None
    assert [r["r"] for r in stats.pearson(df, "x", "y", by=["s"]).collect()] == [None, None]


def test_token_with_a_line_end_fails_also_when_only_counted(spark):
    # The carriage return is put there on purpose.
    lines = spark.createDataFrame([(1, "7 12\r")], "line_id long, line string")
    with pytest.raises(Exception, match="not a decimal integer"):
        records.space_separated_integers(lines).count()
