"""Writers for tab-separated listings and CSV reports, and the CSV reader.

* ``write_tsv``: headerless, tab-separated, no quoting; a folder of part
  files whose concatenation in part order is the listing.
* ``write_csv``: one CSV file with a header row.  Fields holding a comma, a
  double quote, a line break or outer white space are quoted with inner
  quotes doubled; an empty string is an empty quoted field and null an empty
  field.  Reports are small (one row per title or genre and title), so each
  is sorted and written by one task into one file, header first.
* ``read_csv``: reads such files back, telling empty strings from nulls.
* ``write_reports``: several reports from one shared intermediate, computed
  once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_EMPTY_MARK = "\u0000"


def _plain(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every column, tab-separated, one line per row, no header or quoting."""
    line = F.concat_ws("\t", *[_plain(F.col(c)) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headerless tab-separated listing back with declared types."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        *[F.get(parts, i).cast(f.dataType).alias(f.name) for i, f in enumerate(struct.fields)])


def _csv_field(c: Column, is_text: bool) -> Column:
    if not is_text:
        return _plain(c)
    needs_quotes = c.rlike(r'[,"\r\n]') | c.rlike(r"^\s|\s\z") | (c == "")
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def _csv_name(name: str) -> str:
    if any(ch in name for ch in ',"\r\n') or name != name.strip() or not name:
        return '"' + name.replace('"', '""') + '"'
    return name


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              order: Sequence[tuple[str, bool]] = ()) -> None:
    """Write one CSV file with a header row.

    ``order`` lists ``(column, ascending)`` pairs giving the order of the
    data rows; the header is sorted before them.  The file is written by one
    task, which is meant for reports of bounded size.
    """
    spark = df.sparkSession
    header = ",".join(_csv_name(f.name) for f in df.schema.fields)
    line = F.concat_ws(",", *[_csv_field(F.col(f.name), isinstance(f.dataType, StringType))
                             for f in df.schema.fields])
    keys = [f"_o{i}" for i in range(len(order))]
    body = df.select(F.lit(1).alias("_k"),
                     *[F.col(c).alias(k) for (c, _), k in zip(order, keys)],
                     line.alias("value"))
    head = spark.createDataFrame([(0, header)], "_k int, value string")
    sort = [F.col("_k")] + [F.col(k).asc() if up else F.col(k).desc()
                            for (_, up), k in zip(order, keys)]
    (head.unionByName(body, allowMissingColumns=True)
     .repartition(1).sortWithinPartitions(*sort)
     .select("value").write.mode(mode).text(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file with a header row, keeping empty strings apart from nulls."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("quote", '"')
           .option("emptyValue", _EMPTY_MARK).option("nullValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST")
           .schema(struct).csv(path))
    return raw.select(*[
        (F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
         if isinstance(f.dataType, StringType) else F.col(f.name)).alias(f.name)
        for f in struct.fields])


def write_reports(reports: Mapping[str, DataFrame], out_dir: str,
                  shared: DataFrame | None = None, mode: str = "overwrite",
                  orders: Mapping[str, Sequence[tuple[str, bool]]] | None = None
                  ) -> dict[str, str]:
    """Write several reports that read one shared intermediate.

    Separate writes would each recompute the shared rows; persisting them
    (memory, spilling to disk) computes them once for all reports.
    """
    paths = {}
    if shared is not None:
        shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, report in reports.items():
            paths[name] = f"{out_dir.rstrip('/')}/{name}.csv"
            write_csv(report, paths[name], mode, (orders or {}).get(name, ()))
    finally:
        if shared is not None:
            shared.unpersist()
    return paths
