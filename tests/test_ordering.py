"""Global positions, range layouts, prefix maxima and the late-edit report against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import ordering
from tessera.plans import edit_jobs

EDITS = "event_id long, ts timestamp, user_name string, page_title string, summary string, byte_diff long"


def test_global_position_matches_sorted_order(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 613).alias("a"), F.col("id").alias("b"))
    numbered = ordering.with_global_position(df, -F.col("a"), [F.col("a").desc(), F.col("b")], "pos", partitions=7)
    rows = numbered.collect()
    expected = sorted((-r["a"], r["b"]) for r in rows)
    got = sorted(rows, key=lambda r: r["pos"])
    assert [r["pos"] for r in got] == list(range(1, 5001))
    assert [(-r["a"], r["b"]) for r in got] == expected
    again = {(r["a"], r["b"]): r["pos"] for r in numbered.repartition(3).collect()}
    assert again == {(r["a"], r["b"]): r["pos"] for r in rows}


def test_global_position_with_one_partition_and_heavy_ties(spark):
    df = spark.range(300).select((F.col("id") % 3).alias("a"), F.col("id").alias("b"))
    for parts in (1, 4):
        rows = ordering.with_global_position(df, F.col("a"), ["a", "b"], "pos", partitions=parts).collect()
        got = [(r["a"], r["b"]) for r in sorted(rows, key=lambda r: r["pos"])]
        assert got == sorted((r["a"], r["b"]) for r in rows)
        assert sorted(r["pos"] for r in rows) == list(range(1, 301))


def test_prefix_max_matches_brute_force(spark):
    data = [(i, (i * 37) % 101 - (50 if i % 9 == 0 else 0)) for i in range(1, 700)] + [(5, 3), (5, 3)]
    df = spark.createDataFrame(data, "id long, v long")
    got = {(r["id"], r["v"]): r["front"] for r in ordering.prefix_max_before(df, "id", "v", buckets=11).collect()}
    for (i, v), front in got.items():
        earlier = [w for j, w in data if j < i]
        assert front == (max(earlier) if earlier else None)


def test_late_edit_report(spark, table_dir):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, t0, "a", "p", None, 1),
        (2, t0 + dt.timedelta(seconds=100), "b", "p", None, 1),
        (3, t0 + dt.timedelta(seconds=39.5), None, "p", None, 1),  # 60.5 s behind event 2
        (3, t0 + dt.timedelta(seconds=39.5), None, "p", None, 1),  # a repeated delivery
        (4, t0 + dt.timedelta(seconds=40), "c", "p", None, 1),  # exactly 60 s behind: not late
        (5, t0 + dt.timedelta(seconds=500), "d", "p", None, 1),
        (6, t0 + dt.timedelta(seconds=10), "e", "p", None, 1),
    ]
    d = table_dir(edit_events=(rows, EDITS))
    got = {r["event_id"]: (r["user_name"], r["lag_seconds"]) for r in edit_jobs.late_edit_report(spark, d).collect()}
    assert got == {3: (None, 60.5), 6: ("e", 490.0)}


def test_total_order_sort_files(spark, odd_dir, tmp_path):
    out = tmp_path / "out"
    result = edit_jobs.total_order_sort_edits(spark, odd_dir, output_dir=str(out), partitions=5).collect()
    rows = sorted(result, key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["ts"], r["event_id"]) for r in rows]
    assert keys == sorted(keys)
    (run,) = list(out.iterdir())
    ranges = []
    for f in sorted(run.glob("part-*.parquet")):
        part = [(r["ts"], r["event_id"]) for r in spark.read.parquet(str(f)).collect()]
        if part:
            assert part == sorted(part)
            ranges.append((part[0], part[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2


def test_running_maximum_over_sparse_ids_uses_few_buckets(spark):
    df = spark.range(500).selectExpr("id * 10000000000 as event_id", "(id * 7919) % 500 as v")
    got = {r["event_id"]: r["front"] for r in ordering.prefix_max_before(df, "event_id", "v", buckets=8).collect()}
    top = None
    for i in range(500):
        assert got[i * 10000000000] == top
        top = max(top or 0, (i * 7919) % 500)


def test_positions_fill_every_requested_range(spark):
    df = spark.range(4000).selectExpr("id as count")
    placed = ordering.with_global_position(df, F.col("count"), ["count"], partitions=4)
    parts = placed.groupBy(F.spark_partition_id()).agg(F.count("*"), F.min("count"), F.max("count")).collect()
    assert len(parts) == 4 and placed.filter("position <> count + 1").count() == 0


def test_positions_fill_every_range_where_one_value_prevails(spark):
    df = spark.range(3000).selectExpr("if(id < 2900, 2, id - 2890) as count", "id")
    placed = ordering.with_global_position(df, -F.col("count"), [F.desc("count"), "id"], partitions=4)
    parts = placed.groupBy(F.spark_partition_id().alias("part")).agg(F.min("count").alias("low"), F.max("count").alias("high")).collect()
    assert len(parts) == 4
    ranges = sorted((r["low"], r["high"]) for r in parts)
    assert all(high < low for (_, high), (low, _) in zip(ranges, ranges[1:]))


def test_sorted_values_with_and_without_counting(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("a", 2), ("b", None), ("c", 3)], "g string, v long")
    for many_equal in (True, False):
        rows = ordering.sorted_group_values(df, ["g"], "v", many_equal=many_equal).collect()
        assert {r["g"]: r["values"] for r in rows} == {"a": [1, 2, 2], "c": [3]}
