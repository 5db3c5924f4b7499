"""Jobs over schemaless JSON documents (``uni_docs``)."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import documents
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    # A body with a repeated key is well-formed; without this setting its fields read as null.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, data_dir, "uni_docs", ["doc_id", "coll", "body"])


def _checked(spark: SparkSession, data_dir: str, run: str, collection: str | None) -> DataFrame:
    """Validate the documents, quarantine the invalid ones and return the checked rows.

    ``<run>/quarantine`` gets the ``doc_id`` and raw ``body`` of every invalid document.
    """
    docs = _docs(spark, data_dir)
    if collection is not None:
        docs = docs.filter(F.col("coll") == F.lit(collection))
    checked = documents.with_validity(docs)
    checked.filter(~F.col("valid")).select("doc_id", "body").write.mode("errorifexists").parquet(f"{run}/quarantine")
    return checked


def validate_documents(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``doc_id, coll, valid`` for every document; invalid bodies are quarantined."""
    run = new_run_dir(spark, "validate_documents", output_dir)
    return _checked(spark, data_dir, run, None).select("doc_id", "coll", "valid")


VALIDATE_DOCUMENTS_SQL = """
SELECT doc_id, coll, coalesce(json_valid(body) AND json_type(body::JSON) = 'OBJECT', false) AS valid
FROM (SELECT doc_id, coll, CASE WHEN json_valid(body) THEN body END AS body FROM uni_docs)
"""


def document_find_job(
    spark: SparkSession, data_dir: str, collection: str = "professors", output_dir: str | None = None
) -> DataFrame:
    """``doc_id, body`` of every valid document of ``collection`` (an empty filter)."""
    run = new_run_dir(spark, "document_find", output_dir)
    checked = _checked(spark, data_dir, run, collection)
    return checked.filter(F.col("valid")).select("doc_id", "body")


DOCUMENT_FIND_SQL = """
SELECT doc_id, body FROM uni_docs
WHERE coll = 'professors' AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON) = 'OBJECT'
"""


def find_documents(
    spark: SparkSession, data_dir: str, collection: str = "professors", where: dict[str, Any] | None = None
) -> DataFrame:
    """``doc_id, body`` of the valid documents of ``collection`` whose fields equal ``where``.

    ``where`` maps dotted field paths to strings, numbers or booleans; names are
    case-sensitive, strings compare exactly and types must agree.
    """
    docs = _docs(spark, data_dir).filter(F.col("coll") == F.lit(collection))
    return documents.find(docs, where).select("doc_id", "body")


FIND_DOCUMENTS_SQL = DOCUMENT_FIND_SQL


def professors_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed professor table: ``doc_id, name, rank, room, building, floor, courses, faculty``."""
    docs = _docs(spark, data_dir).filter(F.col("coll") == F.lit("professors"))
    valid = documents.with_validity(docs).filter(F.col("valid"))
    return documents.professor_fields(valid)


def _typed(path: str, kind: str) -> str:
    value = f"json_extract(j, '{path}')"
    text = f"json_extract_string(j, '{path}')"
    t = f"json_type(j, '{path}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {text} END"
    if kind == "long":
        return (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({value} AS BIGINT) "
            f"WHEN {t} = 'DOUBLE' AND CAST({value} AS DOUBLE) = floor(CAST({value} AS DOUBLE)) THEN TRY_CAST(CAST({value} AS DOUBLE) AS BIGINT) END"
        )
    raise ValueError(kind)


PROFESSORS_SQL = f"""
WITH d AS (
  SELECT doc_id, CAST(body AS JSON) AS j FROM uni_docs
  WHERE coll = 'professors' AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON) = 'OBJECT')
SELECT doc_id,
  CASE WHEN json_exists(j, '$.Name') THEN {_typed('$.Name', 'string')} ELSE {_typed('$.name', 'string')} END AS name,
  {_typed('$.rank', 'string')} AS rank,
  coalesce({_typed('$.room', 'long')},
           CASE WHEN regexp_full_match({_typed('$.room', 'string')}, '[0-9]+') THEN TRY_CAST({_typed('$.room', 'string')} AS BIGINT) END) AS room,
  {_typed('$.office.building', 'string')} AS building,
  {_typed('$.office.floor', 'long')} AS floor,
  CASE WHEN json_type(j, '$.courses') = 'ARRAY' THEN TRY_CAST(json_extract(j, '$.courses') AS BIGINT[]) END AS courses,
  {_typed('$.faculty', 'string')} AS faculty
FROM d
"""


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``coll, path, type, documents, total``: which fields each collection's documents have."""
    return documents.field_profile(_docs(spark, data_dir))


def teaching_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, professor, lectures, hours``: how much everyone teaches."""
    return documents.teaching_load(_docs(spark, data_dir))


TEACHING_LOAD_SQL = f"""
WITH l AS (
  SELECT CAST(body AS JSON) AS j FROM uni_docs
  WHERE coll = 'lectures' AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON) = 'OBJECT'),
named AS (
  SELECT trim(name) AS name, true AS professor, 0 AS lectures, 0.0 AS hours FROM ({PROFESSORS_SQL})
  UNION ALL
  SELECT trim({_typed('$.taught_by', 'string')}), false, 1,
         CASE WHEN json_type(j, '$.hours') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.hours') AS DOUBLE) ELSE 0 END
  FROM l)
SELECT name, bool_or(professor) AS professor, CAST(sum(lectures) AS BIGINT) AS lectures, CAST(sum(hours) AS DOUBLE) AS hours
FROM named WHERE name <> '' GROUP BY name
"""


def document_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, kind, number, found``: whether the lectures and rooms that professors refer to exist."""
    return documents.references(_docs(spark, data_dir))


def _number_sql(value: str) -> str:
    """A whole JSON number or a string of digits as BIGINT, else null."""
    return (
        f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({value} AS BIGINT) "
        f"WHEN json_type({value}) = 'DOUBLE' AND CAST({value} AS DOUBLE) = floor(CAST({value} AS DOUBLE)) THEN TRY_CAST(CAST({value} AS DOUBLE) AS BIGINT) "
        f"WHEN json_type({value}) = 'VARCHAR' AND regexp_full_match({value} ->> '$', '[0-9]+') THEN TRY_CAST({value} ->> '$' AS BIGINT) END"
    )


DOCUMENT_REFERENCES_SQL = f"""
WITH d AS (
  SELECT doc_id, coll, CAST(body AS JSON) AS j FROM uni_docs
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON) = 'OBJECT'),
named AS (
  SELECT DISTINCT doc_id, kind, {_number_sql('v')} AS number FROM (
    SELECT doc_id, 'lecture' AS kind, unnest(CAST(json_extract(j, '$.courses') AS JSON[])) AS v FROM d
    WHERE coll = 'professors' AND json_type(j, '$.courses') = 'ARRAY'
    UNION ALL SELECT doc_id, 'room', json_extract(j, '$.room') FROM d WHERE coll = 'professors')),
there AS (
  SELECT CASE coll WHEN 'lectures' THEN 'lecture' ELSE 'room' END AS kind, {_number_sql('v')} AS number
  FROM (SELECT coll, json_extract(j, CASE coll WHEN 'lectures' THEN '$.lecture_no' ELSE '$.room' END) AS v FROM d WHERE coll IN ('lectures', 'rooms')))
SELECT doc_id, kind, number, (SELECT count(*) FROM there t WHERE t.kind = n.kind AND t.number = n.number) AS found
FROM named n WHERE number IS NOT NULL
"""
