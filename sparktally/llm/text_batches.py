"""Run vectorised Python over the texts of a table in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: UTF-8 bytes of text handed over at once; a longer text makes a chunk of its own.
CHUNK_BYTES = 2_000_000

#: Bytes of rows that go to Python at once.
BATCH_BYTES = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Work = Callable[[list[str]], Sequence]


def bound_batches(spark: SparkSession) -> None:
    """Bound the batches of Python functions by bytes, unless the cluster has set a bound.

    Spark counts rows by default, and ten thousand long texts do not fit a worker.
    """
    if not spark.sparkContext.getConf().contains(_BATCH_SETTING):
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def map_texts(docs: DataFrame, make_work: Callable[[], Work], columns: str,
              keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Columns computed from whole texts, beside the columns in ``keep``.

    ``make_work`` runs once per task and returns a function from a list of texts to one
    sequence per column that ``columns`` declares (DDL).  A null text is passed as empty.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(*keep, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    kept_schema = rows.drop("_text").schema
    schema = docs.sparkSession.createDataFrame([], columns).schema
    full = kept_schema.__class__([*kept_schema.fields, *schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, work = to_arrow_schema(full), make_work()
        for batch in batches:
            for chunk in _chunks(batch):
                made = work(chunk.column(len(keep)).to_pylist())
                fields = list(arrow)[len(keep):]
                yield pa.RecordBatch.from_arrays(
                    [*[chunk.column(i).cast(arrow[i].type) for i in range(len(keep))],
                     *[pa.array(m, f.type) for m, f in zip(made, fields, strict=True)]],
                    names=arrow.names)

    return rows.mapInArrow(run, full)


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = size = 0
    for row, length in enumerate(pa.compute.binary_length(batch.column(batch.num_columns - 1)).to_pylist()):
        if row > start and size + length > CHUNK_BYTES:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)
