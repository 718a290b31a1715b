"""Reusable DataFrame operators, general over column names.

Every operator is a thin, declarative wrapper over the DataFrame API, so
Catalyst keeps pushing filters and pruning columns through them and picks
join strategies from statistics and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.stats import count_mean_dev


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# --------------------------------------------------------------------------
# Projections, filters, row generators


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append (or replace) a column computed from other columns."""
    return df.withColumn(name, expr)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def flat_map(df: DataFrame, array: Column, out: str) -> DataFrame:
    """One row per element of ``array``, keeping every input column.

    An empty or null array drops the row.
    """
    return df.withColumn(out, F.explode(array))


def flat_map_to(df: DataFrame, array: Column, names: Sequence[str]) -> DataFrame:
    """One row per element of ``array``, replacing the input columns.

    Struct elements become one column per field, named by ``names``;
    scalar elements become the single column ``names[0]``.
    """
    exploded = df.select(F.explode(array).alias("_elem"))
    field = exploded.schema["_elem"].dataType
    if hasattr(field, "fields"):
        return exploded.select(*[F.col("_elem").getField(f.name).alias(n)
                                 for f, n in zip(field.fields, names)])
    return exploded.select(F.col("_elem").alias(names[0]))


def coerce_columns(df: DataFrame, types: dict[str, str],
                   null_as_zero: bool = False) -> DataFrame:
    """Cast columns to the given types; unreadable values become null (or 0)."""
    out = df
    for name, type_name in types.items():
        value = F.col(name).try_cast(type_name)
        if null_as_zero:
            value = F.coalesce(value, F.lit(0).cast(type_name))
        out = out.withColumn(name, value)
    return out


# --------------------------------------------------------------------------
# Joins


def join_dimensions(fact: DataFrame, dims: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Inner equi-join a fact table to its dimensions, one key column kept.

    Facts without a matching dimension row drop out; repeated dimension keys
    multiply rows.  The strategy is left to the optimizer: a dimension small
    by its statistics is broadcast, a large one is shuffle-joined with the
    adaptive skew-join split for hot keys.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, on=key, how="inner")
    return out


def attach_group_size(df: DataFrame, keys: str | Sequence[str], out: str) -> DataFrame:
    """Append the number of rows sharing each key to every row.

    The sizes are a map-side-combined aggregate (one row per key) joined
    back, rather than a window: a window would send every row of a hot key to
    one task, while the join back keeps the detail rows where they are.
    """
    k = _cols(keys)
    sizes = df.groupBy(*k).agg(F.count(F.lit(1)).alias(out))
    return df.join(sizes, on=k, how="inner")


# --------------------------------------------------------------------------
# Aggregations


def group_count(df: DataFrame, keys: str | Sequence[str], out: str = "count") -> DataFrame:
    """Rows per key, as a 64-bit count."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(out))


def group_sum(df: DataFrame, keys: str | Sequence[str], value: str,
              out: str | None = None) -> DataFrame:
    """64-bit integer sum per key (partial sums are combined map-side)."""
    return df.groupBy(*_cols(keys)).agg(
        F.sum(F.col(value).cast("long")).alias(out or value))


def group_stats(df: DataFrame, keys: str | Sequence[str], value: str,
                names: Sequence[str] = ("numRatings", "rating", "devRating")) -> DataFrame:
    """Count, mean and population standard deviation per key in one pass."""
    return count_mean_dev(df.groupBy(*_cols(keys)), value, tuple(names))


def pivot_wide(df: DataFrame, keys: str | Sequence[str], label: str, value: Column | str,
               labels: Sequence, agg=None, names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide over a fixed label list, one column per label.

    Each output column takes the value of the row whose ``label`` equals that list
    entry; rows with other labels are ignored, and a label without rows gives null.  A label that
    occurs twice for a key raises an error, unless ``agg`` says how to combine its values.
    It is one conditional aggregation, so hot keys are combined map-side and no
    label-discovery job runs.
    """
    v = F.col(value) if isinstance(value, str) else value

    def only(cell: Column) -> Column:
        # Wrapped in a struct, a null value counts as a row too.
        rows = F.count(F.when(cell.isNotNull(), F.lit(1)))
        repeated = F.raise_error(F.lit(f"a value of {label} occurs twice for one key"))
        return F.when(rows > 1, repeated).otherwise(F.max(cell)).getField("v")

    outs = names or [str(x) for x in labels]
    one = v if agg else F.struct(v.alias("v"))
    aggs = [(agg or only)(F.when(F.col(label) == F.lit(x), one)).alias(n) for x, n in zip(labels, outs)]
    return df.groupBy(*_cols(keys)).agg(*aggs)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Every task counts its own rows and sends one number, so a large side costs
    its scan but never gathers rows in one task, as a limit would.
    """
    return df.count() <= max_rows


# --------------------------------------------------------------------------
# Windows, sorts and top-k


def top_k_per_group(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str | None = None) -> DataFrame:
    """At most ``k`` rows per group, best first; ties beyond the cut are cut.

    ``row_number`` under a ``<= k`` filter plans as a window group limit, so
    each task keeps only its best k rows per group before the shuffle.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    rn = "_rn" if rank_col is None else rank_col
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    return out.drop("_rn") if rank_col is None else out


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Total order over the table (a range-partitioned sort)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The best ``k`` rows of the whole table (a bounded take-ordered)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def first_rows(df: DataFrame, n: int) -> DataFrame:
    return df.limit(n)


#: Rows that a task gets on average at most where ``partitions_for`` sets the number of partitions.
ROWS_PER_TASK = 1_000_000


def partitions_for(df: DataFrame) -> list[int]:
    """First argument of a repartitioning of ``df`` that keeps its tasks small, or nothing.

    The session's number of shuffle partitions is fixed, so that tasks grow with the table; large
    tables get more partitions.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-df.count() // ROWS_PER_TASK)
    return [wanted] if wanted > usual else []


def with_global_position(df: DataFrame, order: Sequence[str], out: str = "position",
                         checkpoint: bool = True) -> DataFrame:
    """Number rows 1..n in a total order without a single-task window.

    The rows are range-partitioned and sorted within partitions; each row's
    index inside its partition comes from ``monotonically_increasing_id``,
    and a table of partition sizes (one row per partition) gives each
    partition's starting offset.  The sorted rows are checkpointed to the
    session's checkpoint folder so both uses read the same materialized
    partitioning.
    """
    sorted_df = (df.repartitionByRange(*partitions_for(df), *[F.col(c) for c in order])
                   .sortWithinPartitions(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_local", F.monotonically_increasing_id()
                               - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    if checkpoint:
        sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_start"))
    return (sorted_df.join(F.broadcast(starts), "_pid")
            .withColumn(out, F.col("_start") + F.col("_local") + 1)
            .drop("_pid", "_local", "_start"))
