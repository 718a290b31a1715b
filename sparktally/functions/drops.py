"""Column expressions that validate and read raw ``user::movie::rating::time`` lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"
_ASCII_SPACE = r"[ \t\n\x0B\f\r]"
_DIGITS = r"^[0-9]+\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

REASONS = ("empty", "field_count", "not_integer", "rating_range")


def strip_bom(line: Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(line, r"^\uFEFF", "")


def trim_ascii(text: Column) -> Column:
    """Trim ASCII white space at both ends (not only spaces, as ``trim`` does)."""
    return F.regexp_replace(text, rf"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\z", "")


def clean_line(line: Column) -> Column:
    return trim_ascii(strip_bom(line))


def fields(text: Column) -> Column:
    """All ``::``-separated fields, empty trailing fields kept."""
    return F.split(text, FIELD_SEPARATOR, -1)


def _digit_long(field: Column) -> Column:
    """The field as bigint when it is a plain digit string that fits, else null."""
    return F.when(field.rlike(_DIGITS), field.try_cast("bigint"))


# A well-formed line in one match: an optional leading byte-order mark,
# ASCII white space, four digit fields joined by '::', ASCII white space.
_WELL_FORMED = (rf"^\uFEFF?{_ASCII_SPACE}*([0-9]+)::([0-9]+)::([0-9]+)::([0-9]+)"
                rf"{_ASCII_SPACE}*\z")


def _detailed(line: Column) -> dict[str, Column]:
    text = clean_line(line)
    parts = fields(text)
    user = _digit_long(F.get(parts, 0))
    movie = _digit_long(F.get(parts, 1))
    rating = _digit_long(F.get(parts, 2))
    rated_at = _digit_long(F.get(parts, 3))
    reason = (F.when(text == "", F.lit("empty"))
              .when(F.size(parts) != 4, F.lit("field_count"))
              .when(user.isNull() | movie.isNull() | rating.isNull() | rated_at.isNull(),
                    F.lit("not_integer"))
              .when((rating < 1) | (rating > 5), F.lit("rating_range")))
    return {"user_id": user, "movie_id": movie, "rating": rating, "rated_at": rated_at,
            "reason": reason}


def parsed_columns(line: Column) -> dict[str, Column]:
    """Typed fields of a line plus the reason it is rejected (null when good).

    A line is good when, after removing a byte-order mark and trimming ASCII
    white space, it has exactly four fields, each a digit string fitting a
    signed 64-bit integer, and the third (the rating) lies in 1..5.

    Almost every line is good, so one regular expression recognises the
    good shape and captures the fields; the field-by-field checks that name
    a reason run only on lines it does not accept.  A filter on the reason
    therefore costs one match per good line, even where the optimizer
    repeats the expression in the filter and the projection.
    """
    shaped = line.rlike(_WELL_FORMED)
    fast = [F.regexp_extract(line, _WELL_FORMED, i).try_cast("bigint") for i in range(1, 5)]
    good = (shaped & fast[0].isNotNull() & fast[1].isNotNull() & fast[3].isNotNull()
            & fast[2].between(1, 5))
    slow = _detailed(line)
    names = ("user_id", "movie_id", "rating", "rated_at")
    typed = {n: F.when(shaped, f).otherwise(slow[n]) for n, f in zip(names, fast)}
    typed["rating"] = typed["rating"].cast("int")
    typed["reason"] = F.when(good, F.lit(None).cast("string")).otherwise(slow["reason"])
    return typed


def lenient_field(parts: Column, index: int, type_name: str,
                  null_as_zero: bool = False) -> Column:
    """Field ``index`` (0-based) read as a signed base-10 integer, else null or 0."""
    field = trim_ascii(F.get(parts, index))
    value = F.when(field.rlike(_SIGNED_DIGITS), field.try_cast(type_name))
    return F.coalesce(value, F.lit(0).cast(type_name)) if null_as_zero else value


def file_day_start(file_name: Column) -> Column:
    """Epoch seconds of midnight UTC of the ``ratings-YYYYMMDD`` day in a file name, or null."""
    day = F.try_to_date(F.regexp_extract(file_name, r"ratings-(\d{8})", 1), "yyyyMMdd")
    return F.unix_date(day).cast("long") * F.lit(86400)
