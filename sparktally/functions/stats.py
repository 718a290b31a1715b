"""Aggregate expressions for count, mean and population standard deviation.

The deviation of integral values is computed from exact integer moments
instead of Spark's streaming ``stddev_pop``.  Floating-point accumulation
order depends on how rows fall into tasks; exact moments make the result the
same on every run and every partitioning, which keeps top-k cuts on the
deviation stable.  The moments are widened to ``decimal(38,0)`` before the
products, so no group size can overflow them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def moments(value: str, prefix: str = "_m") -> list[Column]:
    """Partial aggregates ``n``, ``sum`` and ``sum of squares`` of a column."""
    v = F.col(value).cast("long")
    return [F.count(v).alias(f"{prefix}_n"),
            F.sum(v).alias(f"{prefix}_s"),
            F.sum(v * v).alias(f"{prefix}_ss")]


def merge_moments(prefix: str = "_m") -> list[Column]:
    """Aggregates that combine partial moments into the moments of the union.

    Moments add up exactly, so rows can be aggregated under a finer key
    first (before a row-multiplying step such as splitting a list) and
    merged under the coarser key afterwards with the same result.
    """
    return [F.sum(f"{prefix}_{m}").alias(f"{prefix}_{m}") for m in ("n", "s", "ss")]


def finish_count_mean_dev(df, names=("numRatings", "rating", "devRating"),
                          prefix: str = "_m"):
    """Replace the moment columns by count, mean and population deviation."""
    n_name, mean_name, dev_name = names
    out = (df.withColumn(n_name, F.col(f"{prefix}_n"))
             .withColumn(mean_name, mean_from_moments(prefix))
             .withColumn(dev_name, pop_stddev_from_moments(prefix)))
    return drop_moments(out, prefix)


def mean_from_moments(prefix: str = "_m") -> Column:
    """Mean as a double: the exact sum divided by the count."""
    return F.col(f"{prefix}_s").cast("double") / F.col(f"{prefix}_n").cast("double")


def pop_stddev_from_moments(prefix: str = "_m") -> Column:
    """Population standard deviation, sqrt((n*ss - s*s) / (n*n))."""
    n = F.col(f"{prefix}_n").cast(_WIDE)
    s = F.col(f"{prefix}_s").cast(_WIDE)
    ss = F.col(f"{prefix}_ss").cast(_WIDE)
    return F.sqrt((n * ss - s * s).cast("double") / (n * n).cast("double"))


def drop_moments(df, prefix: str = "_m"):
    return df.drop(f"{prefix}_n", f"{prefix}_s", f"{prefix}_ss")


def count_mean_dev(grouped, value: str, names=("numRatings", "rating", "devRating"),
                   extra: list[Column] | None = None):
    """Aggregate a grouped frame into count, mean and population deviation.

    ``grouped`` is a ``GroupedData``; ``extra`` adds more aggregates to the
    same single pass.  Rows whose value is null are not counted.
    """
    return finish_count_mean_dev(grouped.agg(*moments(value), *(extra or [])), names)
