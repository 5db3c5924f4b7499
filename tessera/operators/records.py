"""Parsing raw text records into typed rows with explicit rules.

Every parser works on columns with built-in functions: fields come from
``regexp_extract_all``, numbers are checked against a pattern before they are cast,
and a record is either valid (typed fields) or kept aside with its raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGNED = r"^-?[0-9]+\z"


def integer_or_fail(token: Column, what: str = "integer") -> Column:
    """``token`` as a 64-bit integer; any other text fails the query."""
    message = F.concat(F.lit(f"not a decimal {what}: '"), token, F.lit("'"))
    return F.when(token.rlike(SIGNED), token.cast("long")).otherwise(F.raise_error(message))


def space_separated_integers(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per space-separated token: ``keep``, 1-based ``pos`` and ``value``.

    Runs of spaces and leading or trailing spaces give no token; a token that is not
    a decimal integer fails the query instead of being skipped.
    """
    tokens = lines.select(*keep, F.posexplode(F.regexp_extract_all(F.col(text), F.lit("[^ ]+"), 0)).alias("_p", "_t"))
    value = integer_or_fail(F.col("_t"))
    # The filter keeps every row; it makes a query fail that counts tokens without reading their values.
    typed = tokens.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), value.alias("value"))
    return typed.filter(F.col("value").isNotNull())


def calendar_date_ok(year: Column, month: Column, day: Column) -> Column:
    """True when year, month and day form a real date (years 1 to 9999)."""
    ym_ok = year.between(1, 9999) & month.between(1, 12)
    days_in_month = F.when(ym_ok, F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    return ym_ok & day.between(F.lit(1), days_in_month)


# A valid reading: exactly four fields between runs of commas and spaces, the first
# three unsigned integers (year, month, day) and the last an optionally negative one.
SENSOR_LINE = r"^[, ]*([0-9]+)[, ]+([0-9]+)[, ]+([0-9]+)[, ]+(-?[0-9]+)[, ]*\z"


def sensor_readings(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id", "station_id")) -> DataFrame:
    """Parse ``year, month, day, value`` lines, flagging each row ``valid``.

    Fields are the runs of characters other than commas and spaces. A line is valid
    with exactly four fields, all decimal integers (the value may be negative), that
    form a real calendar date. One anchored pattern checks the shape and yields the
    fields, which keeps the generated code small. Invalid rows keep their raw
    ``text`` and null fields.
    """
    line = F.col(text)
    shaped = line.rlike(SENSOR_LINE)
    parsed = lines.select(
        *keep,
        line,
        F.when(shaped, F.regexp_extract(line, SENSOR_LINE, 1).try_cast("int")).alias("_y"),
        F.when(shaped, F.regexp_extract(line, SENSOR_LINE, 2).try_cast("int")).alias("_m"),
        F.when(shaped, F.regexp_extract(line, SENSOR_LINE, 3).try_cast("int")).alias("_d"),
        F.when(shaped, F.regexp_extract(line, SENSOR_LINE, 4).try_cast("long")).alias("_v"),
    )
    complete = F.col("_y").isNotNull() & F.col("_m").isNotNull() & F.col("_d").isNotNull() & F.col("_v").isNotNull()
    valid = F.coalesce(complete & calendar_date_ok(F.col("_y"), F.col("_m"), F.col("_d")), F.lit(False))
    flagged = parsed.withColumn("valid", valid)

    def typed(c: str, name: str) -> Column:
        return F.when(F.col("valid"), F.col(c)).alias(name)

    return flagged.select(
        *keep, F.col(text), typed("_y", "year"), typed("_m", "month"), typed("_d", "day"), typed("_v", "value"), "valid"
    )


def year_month(year: Column, month: Column) -> Column:
    """``yyyy-MM`` with a zero-padded month."""
    return F.format_string("%04d-%02d", year, month)


# Tagged lines: fields split at commas and trimmed of spaces; the tag ignores case.
MATRIX_CELL = r"^ *[Mm] *, *(-?[0-9]+) *, *(-?[0-9]+) *, *(-?[0-9]+) *\z"
VECTOR_ENTRY = r"^ *[Vv] *, *(-?[0-9]+) *, *(-?[0-9]+) *\z"


def matrix_vector_entries(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Tagged ``M,i,j,value`` and ``V,j,value`` lines as ``kind, i, j, value``.

    Fields are split at commas and trimmed of spaces; the tag ignores case. Lines of
    another tag or shape, blank lines and non-integer (or out-of-range) fields give
    no row.
    """
    line = F.col(text)

    def group(pattern: str, n: int) -> Column:
        return F.regexp_extract(line, pattern, n).try_cast("long")

    is_cell, is_entry = line.rlike(MATRIX_CELL), line.rlike(VECTOR_ENTRY)
    parsed = lines.select(
        *keep,
        F.when(is_cell, F.lit("M")).when(is_entry, F.lit("V")).alias("kind"),
        F.when(is_cell, group(MATRIX_CELL, 1)).alias("i"),
        F.when(is_cell, group(MATRIX_CELL, 2)).when(is_entry, group(VECTOR_ENTRY, 1)).alias("j"),
        F.when(is_cell, group(MATRIX_CELL, 3)).when(is_entry, group(VECTOR_ENTRY, 2)).alias("value"),
    )
    complete = (
        ((F.col("kind") == "M") & F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("value").isNotNull())
        | ((F.col("kind") == "V") & F.col("j").isNotNull() & F.col("value").isNotNull())
    )
    return parsed.filter(complete)


def parse_records(
    lines: DataFrame, schema: T.StructType, delimiters: str = ", ", text: str = "line", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed fields by position from delimited lines.

    Fields are the runs of characters other than ``delimiters``, so runs of
    delimiters collapse and leading or trailing ones give no field. The i-th field
    is cast to the i-th type of ``schema``; fields beyond the schema are skipped and
    missing ones are null. Under ANSI mode a malformed number fails the query.
    """
    if not delimiters:
        raise ValueError("delimiters must not be empty")
    klass = "[^" + "".join("\\" + ch if ch in "\\^-[]" else ch for ch in delimiters) + "]+"
    fields = F.regexp_extract_all(F.col(text), F.lit(klass), 0)
    return lines.select(*keep, *[F.get(fields, i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
