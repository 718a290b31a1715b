"""Headerless delimited files with declared schemas, and literal rows.

The ``::``-separated ratings, users and movies files have no header and no
quoting.  Each line is split on the separator by a JVM expression and every
field is converted to its declared type.  A line with the wrong number of
fields, or a field that cannot be read as its type, fails the job; the check
sits in a filter, so it runs even when a query reads only some columns.
An empty field is read as null.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

RATINGS_FILE_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
USERS_FILE_SCHEMA = "user_id bigint, gender string, age int, occupation int, zip string"
MOVIES_FILE_SCHEMA = "movie_id bigint, title string, genres string"


def _as_struct(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _plain_line(struct: StructType, sep: str) -> str | None:
    """A pattern of lines that are surely readable, or None if a type has no simple one."""
    kinds = {LongType: "(?:-?[0-9]{1,18})?", IntegerType: "(?:-?[0-9]{1,9})?", StringType: f"[^{re.escape(sep[0])}]*"}
    fields = [kinds.get(type(field.dataType)) for field in struct.fields]
    return None if None in fields else rf"\A{re.escape(sep).join(fields)}\r?\z"


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType | str,
                   sep: str = "::", encoding: str = "UTF-8") -> DataFrame:
    """Read a headerless, unquoted, ``sep``-separated file into typed columns."""
    struct = _as_struct(schema)
    if encoding.upper().replace("-", "").replace("_", "") == "UTF8":
        raw = spark.read.option("lineSep", "\n").text(path)
    else:
        # Other encodings go through the CSV reader as one unsplit column.
        raw = (spark.read.option("encoding", encoding).option("lineSep", "\n")
               .option("sep", "\u0001").option("quote", "").option("escape", "")
               .option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False)
               .schema("value string").csv(path))
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    parts = F.split(text, re.escape(sep), -1)
    width = len(struct.fields)

    unreadable = F.lit(False)
    typed = []
    for i, field in enumerate(struct.fields):
        # Later filters and sums repeat this expression, so it looks for the separator without a pattern.
        raw_field = F.split_part(F.col("value"), F.lit(sep), F.lit(i + 1))
        if i == width - 1:
            raw_field = (F.when(raw_field.endswith("\r"), F.left(raw_field, F.length(raw_field) - 1))
                         .otherwise(raw_field))
        if isinstance(field.dataType, StringType):
            typed.append(F.when(raw_field != "", raw_field).alias(field.name))
            continue
        value = F.when(raw_field != "", raw_field.try_cast(field.dataType))
        unreadable = unreadable | ((raw_field != "") & value.isNull())
        typed.append(value.alias(field.name))

    # The filter repeats the split for every field, so one match decides about most lines.
    plain = _plain_line(struct, sep)
    check = (F.when(F.col("value").rlike(plain) if plain else F.lit(False), F.lit(True))
             .when(F.size(parts) != width,
                    F.raise_error(F.concat(F.lit(f"expected {width} fields, got "),
                                           F.size(parts).cast("string"),
                                           F.lit(": "), F.col("value"))))
             .when(unreadable,
                   F.raise_error(F.concat(F.lit("unreadable field in line: "), F.col("value"))))
             .otherwise(F.lit(True)))
    return raw.where(check).select(*typed)


def from_rows(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Literal rows as a table."""
    return spark.createDataFrame(rows, schema=schema)
