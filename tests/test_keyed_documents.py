"""Key-value merges and lookups, and JSON document validation and queries."""

from __future__ import annotations

import datetime as dt

from tessera.operators import documents, keyed
from tessera.plans import document_jobs, kv_jobs

UTC = dt.timezone.utc
SNAP = "k long, map_name string, v string, written_ts timestamp"
PUTS = "put_id long, map_name string, k long, v string, put_ts timestamp"
GETS = "get_id long, map_name string, k long"


def _t(minute):
    return dt.datetime(2026, 3, 1, 0, minute, tzinfo=UTC)


def test_put_then_get(spark, table_dir, tmp_path):
    d = table_dir(
        kv_snapshot=([(7, "m", "old", dt.datetime(2025, 1, 1, tzinfo=UTC))], SNAP),
        kv_puts=([(1, "m", 1234, "value1", _t(1))], PUTS),
        kv_gets=([(1, "m", 1234), (2, "m", 99), (3, "other", 1234), (4, "m", 7), (5, "m", 1234)], GETS),
    )
    got = {r["get_id"]: r["v"] for r in kv_jobs.kv_put_get_job(spark, d, output_dir=str(tmp_path / "out")).collect()}
    assert got == {1: "value1", 2: None, 3: None, 4: "old", 5: "value1"}


def test_last_write_wins_with_clock_skew_ties_and_retries(spark, table_dir, tmp_path):
    puts = [
        (1, "m", 1, "a", _t(5)),
        (2, "m", 1, "b", _t(3)),  # arrives later but carries an earlier time
        (3, "m", 2, "x", _t(4)),
        (4, "m", 2, "y", _t(4)),  # equal time: the larger put_id wins
        (4, "m", 2, "y", _t(4)),  # a retried, identical write
        (5, "m", 3, "", _t(1)),   # an empty value is a value
    ]
    snapshot = [(3, "m", "s3", dt.datetime(2025, 1, 1, tzinfo=UTC)), (9, "m", "s9", dt.datetime(2025, 1, 2, tzinfo=UTC))]
    d = table_dir(kv_snapshot=(snapshot, SNAP), kv_puts=(puts, PUTS))
    state = {(r["map_name"], r["k"]): (r["v"], r["source"]) for r in kv_jobs.kv_upsert(spark, d, output_dir=str(tmp_path / "out")).collect()}
    assert state == {("m", 1): ("a", "put"), ("m", 2): ("y", "put"), ("m", 3): ("", "put"), ("m", 9): ("s9", "snapshot")}


def test_upsert_ignores_batch_order(spark):
    rows = [(i, "m", i % 3, f"v{i}", _t(i % 7)) for i in range(1, 40)]
    puts = spark.createDataFrame(rows, PUTS)
    snap = spark.createDataFrame([], SNAP)
    whole = sorted(map(tuple, keyed.upsert_state(snap, puts).collect()))
    shuffled = sorted(map(tuple, keyed.upsert_state(snap, puts.orderBy("v").repartition(5)).collect()))
    assert whole == shuffled


def test_lookup_misses_are_null(spark):
    table = spark.createDataFrame([("a", 1, "x")], "map_name string, k long, v string")
    gets = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "a", 2)], GETS)
    got = {r["get_id"]: r["v"] for r in keyed.lookup(gets, table).collect()}
    assert got == {1: "x", 2: None, 3: None}


DOCS = "doc_id long, coll string, body string"


def _docs(spark, bodies, coll="professors"):
    return spark.createDataFrame([(i + 1, coll, b) for i, b in enumerate(bodies)], DOCS)


def test_validity(spark):
    # Made-up bodies for the test, several deliberately malformed.
    bodies = [
        '{"Name": "Sokrates"}', "{}", "  { \"a\" : [1, {\"b\": null}] }  ", '{"a": 1, "a": 2}',
        '{"Name": "Ka', "[1, 2]", '"text"', "42", '{"a": 1} x', '{"a": 1}{"b": 2}', "", "{'a': 1}", '{"a": NaN}',
    ]
    got = [r["valid"] for r in documents.with_validity(_docs(spark, bodies)).orderBy("doc_id").collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False, False, False]


def test_find_documents(spark, table_dir):
    # Made-up documents for the test; the last one is deliberately truncated.
    bodies = [
        '{"Name": "Sokrates", "room": 226, "office": {"building": "B"}, "rank": "W3"}',
        '{"Name": "Kant", "room": "226", "rank": "W3 "}',
        "{}",
        '{"name": "Sokrates", "room": 226.0, "active": true}',
        '{"Name": "trunc',
    ]
    d = table_dir(uni_docs=([(i + 1, "professors", b) for i, b in enumerate(bodies)] + [(9, "rooms", '{"room": 226}')], DOCS))

    def ids(where):
        return sorted(r["doc_id"] for r in document_jobs.find_documents(spark, d, where=where).collect())

    assert ids(None) == [1, 2, 3, 4]
    assert ids({"Name": "Sokrates"}) == [1]
    assert ids({"room": 226}) == [1, 4]
    assert ids({"room": "226"}) == [2]
    assert ids({"office.building": "B"}) == [1]
    assert ids({"rank": "W3"}) == [1]
    assert ids({"active": True}) == [4]
    assert ids({"Name": "Sokrates", "room": 226}) == [1]


def test_document_find_job_quarantines_invalid(spark, table_dir, tmp_path):
    d = table_dir(uni_docs=([(1, "professors", "{}"), (2, "professors", '{"x'), (3, "rooms", "{}")], DOCS))
    got = sorted(map(tuple, document_jobs.document_find_job(spark, d, output_dir=str(tmp_path / "out")).collect()))
    assert got == [(1, "{}")]
    (run,) = list((tmp_path / "out").iterdir())
    quarantined = spark.read.parquet(str(run / "quarantine")).collect()
    assert [(r["doc_id"], r["body"]) for r in quarantined] == [(2, '{"x')]


def test_professor_fields(spark, table_dir):
    # Made-up professor documents for the test, including a truncated one.
    bodies = [
        '{"Name": " Ann ", "rank": "W2", "room": 12, "office": {"building": "C", "floor": 3}, "courses": [5, 6], "faculty": "Math"}',
        '{"name": "Bob", "room": "0042", "office": {"building": 7}, "faculty": null}',
        '{"Name": 5, "name": "Eve", "room": "12a", "courses": "none"}',
        "{}",
        '{"Name": "broken',
    ]
    d = table_dir(uni_docs=([(i + 1, "professors", b) for i, b in enumerate(bodies)] + [(9, "rooms", '{"Name": "R"}')], DOCS))
    rows = {r["doc_id"]: tuple(r)[1:] for r in document_jobs.professors_from_documents(spark, d).collect()}
    assert rows == {
        1: (" Ann ", "W2", 12, "C", 3, [5, 6], "Math"),
        2: ("Bob", None, 42, None, None, None, None),
        3: (None, None, None, None, None, None, None),
        4: (None, None, None, None, None, None, None),
    }


def test_unusual_but_well_formed_bodies_are_valid(spark, table_dir):
    # Made-up bodies: a repeated key, a very long number, deep nesting, and broken variants of them.
    good = ['{"a": 1, "a": 2}', '{"n": ' + "7" * 5000 + "}", '{"x": ' + "[" * 20000 + "]" * 20000 + "}"]
    bad = ['{"a": 1, "a": }', '{"x": ' + "[" * 20000 + "]" * 19999 + "}", '{"a": 1} {', '[{"a": 1}]']
    rows = [(i, "rooms", body) for i, body in enumerate(good + bad)]
    folder = table_dir(uni_docs=(rows, "doc_id long, coll string, body string"))
    valid = {r["doc_id"]: r["valid"] for r in document_jobs.validate_documents(spark, folder).collect()}
    assert valid == {i: i < len(good) for i in range(len(rows))}
    found = document_jobs.find_documents(spark, folder, "rooms", {"a": 2}).collect()
    assert [r["doc_id"] for r in found] == [0]


def test_fields_of_very_deep_documents_are_found(spark, table_dir):
    # Made-up bodies, deeper and with longer numbers than Spark's parser takes.
    deep = '{"a": "]{", "rest": ' + '{"n": [' * 900 + "7" + "]}" * 900 + ', "room": 226, "Name": "D\\u00e9p"}'
    long_ = '{"Name": "L", "room": 2.' + "0" * 1500 + ', "courses": [1, ' + "9" * 1500 + "]}"
    broken = deep[:-1]
    bodies = [deep, long_, broken, '{"room": 226, "Name": "flat"}']
    d = table_dir(uni_docs=([(i + 1, "professors", b) for i, b in enumerate(bodies)], DOCS))

    def found(where):
        return sorted(r["doc_id"] for r in document_jobs.find_documents(spark, d, where=where).collect())

    assert found({"room": 226}) == [1, 4]
    assert found({"a": "]{", "Name": "Dép"}) == [1]
    assert found({"room": 2}) == [2]
    assert found({}) == [1, 2, 4]
    rows = {r["doc_id"]: (r["name"], r["room"]) for r in document_jobs.professors_from_documents(spark, d).collect()}
    assert rows == {1: ("Dép", 226), 2: ("L", 2), 4: ("flat", 226)}
