"""Schemaless JSON documents: validation, equality filters and typed projections.

Bodies are checked once for being a single well-formed JSON object; valid bodies are
parsed into Spark variants, and field access, type checks and comparisons run on the
variant inside the JVM.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import is_json_object, json_path, object_fields, parse_document, variant_type

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def with_validity(docs: DataFrame, body: str = "body", name: str = "valid") -> DataFrame:
    """Add ``valid``: the body is exactly one well-formed JSON object."""
    return docs.withColumn(name, is_json_object(F.col(body)))


def field(doc: Column, path: str) -> Column:
    """The variant at a dotted ``path``; SQL null when the path does not exist."""
    return F.try_variant_get(doc, json_path(path), "variant")


def is_numeric(value: Column) -> Column:
    t = variant_type(value)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def as_string(value: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(variant_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_long(value: Column, digits_in_string: bool = False) -> Column:
    """The value as a 64-bit integer if it is an integral JSON number, else null.

    With ``digits_in_string`` a JSON string of decimal digits is read as its number.
    """
    number = F.when(is_numeric(value), F.try_variant_get(value, "$", "decimal(38,18)"))
    integral = F.when(number == F.floor(number), number.try_cast("long"))
    if not digits_in_string:
        return integral
    text = as_string(value)
    return F.coalesce(integral, F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long")))


def as_long_array(value: Column) -> Column:
    """The value as ``array<bigint>`` if it is a JSON array of integers, else null."""
    return F.when(variant_type(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<bigint>"))


def equals(doc: Column, path: str, expected: Any) -> Column:
    """True when ``path`` exists and holds ``expected`` with the same JSON type.

    Strings compare exactly, numbers by value, booleans as booleans.
    """
    value = field(doc, path)
    if isinstance(expected, bool):
        return (variant_type(value) == "BOOLEAN") & (F.try_variant_get(value, "$", "boolean") == F.lit(expected))
    if isinstance(expected, int):
        return is_numeric(value) & (F.try_variant_get(value, "$", "decimal(38,18)") == F.lit(Decimal(expected)))
    if isinstance(expected, float):
        return is_numeric(value) & (F.try_variant_get(value, "$", "double") == F.lit(expected))
    if isinstance(expected, str):
        return as_string(value) == F.lit(expected)
    raise TypeError(f"unsupported filter value for {path!r}: {expected!r}")


def matches(doc: Column, where: dict[str, Any] | None) -> Column:
    """AND of :func:`equals` over ``where``; an empty filter matches every document."""
    cond = F.lit(True)
    for path, expected in (where or {}).items():
        cond = cond & F.coalesce(equals(doc, path, expected), F.lit(False))
    return cond


def find(docs: DataFrame, where: dict[str, Any] | None, body: str = "body") -> DataFrame:
    """Valid documents whose fields equal all of ``where``."""
    valid = with_validity(docs, body).filter(F.col("valid")).drop("valid")
    return valid.filter(matches(parse_document(F.col(body)), where))


def field_profile(docs: DataFrame, collection: str = "coll", body: str = "body") -> DataFrame:
    """``collection, path, type, documents, total``: the fields that valid documents really have.

    ``documents`` have a value of that type at that dotted path, of ``total`` in the collection.
    """
    found = docs.select(collection, F.explode(object_fields(body)).alias("_field")).filter("_field <> ''")
    totals = with_validity(docs, body).filter("valid").groupBy(collection).agg(F.count(F.lit(1)).alias("total"))
    return found.groupBy(collection, "_field").count().join(totals, collection).select(
        collection,
        F.expr("substr(_field, instr(_field, ':') + 1)").alias("path"),
        F.substring_index("_field", ":", 1).alias("type"),
        F.col("count").alias("documents"),
        "total",
    )


def professor_name(doc: Column) -> Column:
    """The string at ``Name``, or at ``name`` where there is no ``Name``."""
    named = field(doc, "Name")
    return F.when(named.isNotNull(), as_string(named)).otherwise(as_string(field(doc, "name")))


def teaching_load(docs: DataFrame) -> DataFrame:
    """``name, professor, lectures, hours`` for everyone named by a professor or lecture document.

    Both kinds become rows of one aggregation, so no join can multiply a lecture. Names lose
    outer spaces; hours that are not a number count 0.
    """
    valid = with_validity(docs.filter(F.col("coll").isin("professors", "lectures"))).filter("valid")
    doc = parse_document("body")
    is_professor = F.col("coll") == "professors"
    name = F.when(is_professor, professor_name(doc)).otherwise(as_string(field(doc, "taught_by")))
    given = F.when(~is_professor & is_numeric(field(doc, "hours")), F.try_variant_get(field(doc, "hours"), "$", "double"))
    named = valid.select(F.trim(name).alias("name"), is_professor.alias("professor"), F.coalesce(given, F.lit(0.0)).alias("hours"))
    return named.filter("name <> ''").groupBy("name").agg(
        F.max("professor").alias("professor"), F.count_if(~F.col("professor")).alias("lectures"), F.sum("hours").alias("hours")
    )


def references(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, number, found``: lectures and rooms that professors name, and how many documents have that number.

    Numbers are whole JSON numbers or strings of digits, compared by value; a number named twice by
    a document gives one row, and anything else at its place gives none.
    """
    valid = with_validity(docs).filter("valid")
    doc = parse_document("body")

    def number(value: Column) -> Column:
        return as_long(value, digits_in_string=True)

    def numbered(collection: str, kind: str, numbers: Column) -> DataFrame:
        own = valid.filter(F.col("coll") == collection)
        return own.select("doc_id", F.lit(kind).alias("kind"), F.explode(numbers).alias("number")).filter("number is not null")

    courses = field(doc, "courses")
    lectures = F.when(variant_type(courses).startswith("ARRAY"), F.try_variant_get(courses, "$", "array<variant>"))
    named = numbered("professors", "lecture", F.transform(lectures, number)).unionByName(
        numbered("professors", "room", F.array(number(field(doc, "room"))))
    )
    there = numbered("lectures", "lecture", F.array(number(field(doc, "lecture_no")))).unionByName(
        numbered("rooms", "room", F.array(number(field(doc, "room"))))
    )
    counts = there.groupBy("kind", "number").agg(F.count(F.lit(1)).alias("found"))
    joined = named.distinct().join(counts, ["kind", "number"], "left")
    return joined.select("doc_id", "kind", "number", F.coalesce("found", F.lit(0)).alias("found"))


def professor_fields(docs: DataFrame, body: str = "body") -> DataFrame:
    """Typed professor columns from valid professor bodies."""
    doc = parse_document(F.col(body))
    return docs.select(
        "doc_id",
        professor_name(doc).alias("name"),
        as_string(field(doc, "rank")).alias("rank"),
        as_long(field(doc, "room"), digits_in_string=True).alias("room"),
        as_string(field(doc, "office.building")).alias("building"),
        as_long(field(doc, "office.floor")).alias("floor"),
        as_long_array(field(doc, "courses")).alias("courses"),
        as_string(field(doc, "faculty")).alias("faculty"),
    )
