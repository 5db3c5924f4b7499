"""Clashes and answers among edits, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from tessera.operators import timeline
from tessera.plans import edit_jobs

START = dt.datetime(1969, 12, 31, 23)


@pytest.fixture(scope="module")
def edits():
    """Made-up edits around 1970, many at the same second, on pages with one or several users."""
    rng = random.Random(2)
    times = [START + dt.timedelta(seconds=rng.choice([rng.randint(0, 7200), 3600 + rng.randint(0, 40)])) for _ in range(400)]
    return [(i, rng.choice("PPPQR"), rng.choice("aaabc"), t) for i, t in enumerate(times)]


@pytest.fixture(scope="module")
def table(spark, edits):
    return spark.createDataFrame(edits, "event_id long, page string, user string, ts timestamp").repartition(4).persist()


@pytest.mark.parametrize("gap", [0, 1, 60, 500])
def test_clashes_equal_those_of_all_pairs(table, edits, gap):
    expected: dict[str, tuple[int, set]] = {}
    for a in edits:
        for b in edits:
            if a[0] < b[0] and a[1] == b[1] and a[2] != b[2] and abs((a[3] - b[3]).total_seconds()) <= gap:
                n, members = expected.get(a[1], (0, set()))
                expected[a[1]] = (n + 1, members | {a[0], b[0]})
    found = {r["page"]: (r["clashes"], r["edits"]) for r in timeline.clashes(table, "page", "user", "ts", gap).collect()}
    assert found == {page: (n, len(members)) for page, (n, members) in expected.items()}


@pytest.mark.parametrize("within", [1, 30, 600])
def test_first_answers_equal_those_of_all_pairs(table, edits, within):
    rows = timeline.first_answers(table, "page", "user", "ts", "event_id", within).collect()
    assert len(rows) == len(edits)
    for row in rows:
        later = [
            (t, i, user) for i, page, user, t in edits
            if page == row["page"] and user != row["user"] and 0 < (t - row["ts"]).total_seconds() <= within
        ]
        assert (tuple(row["answer"]) if row["answer"] else None) == min(later, default=None)


def test_example_of_two_clashes(spark, table_dir):
    at = dt.datetime(2026, 3, 1, 10)
    rows = [(1, "P", "A", at), (2, "P", "B", at + dt.timedelta(minutes=1)), (3, "P", "A", at + dt.timedelta(seconds=90)), (3, "P", "A", at + dt.timedelta(seconds=90)), (4, "P", None, at)]
    folder = table_dir(edit_events=(rows, "event_id long, page_title string, user_name string, ts timestamp"))
    assert [tuple(r) for r in edit_jobs.contested_pages_job(spark, folder).collect()] == [("P", 2, 3)]


def test_totals_without_edits(spark, table_dir):
    folder = table_dir(edit_events=([], "event_id long, page_title string, user_name string, ts timestamp, byte_diff long"))
    assert [tuple(r) for r in edit_jobs.edit_totals_job(spark, folder).collect()] == [("total", None, None, 0, 0, 0)]


def test_totals_count_pages_of_a_day_and_user_without_merging_them(spark, table_dir):
    one, two = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 2, 10)
    rows = [(1, one, "A", "P", 1), (1, one, "A", "P", 1), (2, one, "A", "P", 2), (3, one, "A", None, 4), (4, two, "A", "P", None), (5, two, None, "Q", 8), (6, None, "A", "Q", 16)]
    folder = table_dir(edit_events=(rows, "event_id long, ts timestamp, user_name string, page_title string, byte_diff long"))
    totals = edit_jobs.edit_totals_job(spark, folder)
    first, second = one.date(), two.date()
    assert {tuple(r) for r in totals.collect()} == {
        ("day_user", first, "A", 3, 7, 2), ("day_user", second, "A", 1, None, 1), ("day_user", second, None, 1, 8, 1), ("day_user", None, "A", 1, 16, 1),
        ("day", first, None, 3, 7, 2), ("day", second, None, 2, 8, 2), ("day", None, None, 1, 16, 1),
        ("user", None, "A", 5, 23, 3), ("user", None, None, 1, 8, 1), ("total", None, None, 6, 31, 3),
    }
    # Every level sums up the day, the user or the page before its rows are exchanged.
    expand = next(line for line in totals._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line)
    copies = re.findall(r"\[([^\[\]]+)\]", expand)[:4]
    assert len(copies) == 4 and all("null" in copy for copy in copies)


def test_editors_of_a_period_come_from_hourly_summaries(spark, sf_small, tmp_path):
    edit_jobs.store_page_editors(spark, sf_small, f"{tmp_path}/summaries")
    edits = spark.read.parquet(f"{sf_small}/edit_events.parquet").filter("user_name is not null").select("page_title", "user_name", "ts").collect()
    days = [None, dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 5, 7, tzinfo=dt.timezone.utc)]
    for start, end in [(None, None), (days[1], None), (days[1], days[2])]:
        low = start or dt.datetime.min
        high = end.replace(tzinfo=None) if end else dt.datetime.max
        users: dict[str, set] = {}
        for page, user, ts in edits:
            if low <= ts < high:
                users.setdefault(page, set()).add(user)
        found = dict(map(tuple, edit_jobs.page_editors(spark, f"{tmp_path}/summaries", start, end).collect()))
        assert found.keys() == users.keys()
        assert all(abs(n - len(users[page])) <= max(1, 0.1 * len(users[page])) for page, n in found.items())
    with pytest.raises(ValueError, match="whole hour"):
        edit_jobs.page_editors(spark, f"{tmp_path}/summaries", dt.datetime(2026, 3, 3, 1, 30))


def test_many_editors_are_counted_within_a_tenth(spark, table_dir):
    at = dt.datetime(2026, 3, 1, 10)
    rows = [(i, "Busy", f"user {i % 5000}", at + dt.timedelta(minutes=i % 300)) for i in range(15_000)]
    folder = table_dir(edit_events=(rows, "event_id long, page_title string, user_name string, ts timestamp"))
    (row,) = edit_jobs.page_editors_job(spark, folder).collect()
    assert abs(row["editors"] - 5000) <= 500
