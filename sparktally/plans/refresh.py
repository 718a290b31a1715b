"""Keep the five rating reports up to date with delivered rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparktally.plans.drops import CurrentRatingsStore, RatingsDeltaLoad
from sparktally.plans.jobs import REPORT_NAMES, REPORT_ORDERS, rating_reports
from sparktally.sources.sinks import read_csv, write_reports


class RatingReports:
    """The five reports on the current ratings, replaced together.

    Layout under ``root``: ``load`` has the delivered ratings, their quarantine and the ledger of files,
    ``current`` the current ratings, and ``reports/edition=<n>`` the CSV files of one edition, which is
    numbered like the version of the current ratings that it reports on.  ``editions`` lists the
    editions whose files are all written; the last of them is the one to read.  A run that stops
    earlier leaves the edition before it in place.
    """

    def __init__(self, spark: SparkSession, root: str, raters: DataFrame, films: DataFrame,
                 min_ratings: int = 100, top: int = 10, div: int = 5):
        self.spark = spark
        self.root = root.rstrip("/")
        self.load = RatingsDeltaLoad(spark, f"{self.root}/load")
        self.current = CurrentRatingsStore(spark, f"{self.root}/current")
        self._dimensions = raters, films
        self._limits = min_ratings, top, div

    def initialise(self, ratings: DataFrame) -> None:
        """Start from a snapshot of ratings and publish its reports."""
        self.load.initialise(ratings)
        self.current.initialise(ratings)
        self._publish()

    def edition(self) -> int | None:
        """The number of the edition to read."""
        try:
            return self.spark.read.parquet(f"{self.root}/editions").agg(F.max("edition")).first()[0]
        except AnalysisException:
            return None

    def folder(self, edition: int | None = None) -> str:
        """Where the CSV files of an edition are, those of the last one by default."""
        return f"{self.root}/reports/edition={self.edition() if edition is None else edition}"

    def _reports(self) -> tuple[DataFrame, dict[str, DataFrame]]:
        return rating_reports(self.current.read(), *self._dimensions, *self._limits)

    def _publish(self) -> None:
        edition = self.current.version()
        shared, reports = self._reports()
        write_reports(reports, self.folder(edition), shared=shared, orders=REPORT_ORDERS)
        (self.spark.range(1).select(F.lit(edition).alias("edition"))
         .write.mode("append").parquet(f"{self.root}/editions"))

    def _rows(self, edition: int) -> DataFrame:
        """``(report, genre, title)`` of every row of an edition."""
        _, reports = self._reports()
        rows = None
        for name in REPORT_NAMES:
            report = read_csv(self.spark, f"{self.folder(edition)}/{name}.csv", reports[name].schema)
            genre = F.col("genre") if "genre" in report.columns else F.lit(None).cast("string")
            named = report.select(F.lit(name).alias("report"), genre.alias("genre"), "title")
            rows = named if rows is None else rows.unionAll(named)
        return rows

    def refresh(self, drops: DataFrame) -> DataFrame:
        """Load new files, merge them into the current ratings, and publish new reports.

        Returns ``(report, genre, title, change)`` for the rows that ``entered`` or ``left`` since the edition
        before.  Files delivered again change nothing, and without a new file there is no new edition.
        """
        self.load.load(drops)
        # What an earlier run loaded but did not merge is merged now.
        files = self.load.files().join(self.current.merged_files(), "file_name", "left_anti")
        if not files.isEmpty():
            rows = self.load.ratings_with_files().join(files, "file_name", "left_semi")
            self.current.merge(rows, files)
        before = self.edition()
        if before != self.current.version():
            self._publish()
        counts = self._rows(before).withColumn("n", F.lit(-1)).unionAll(
            self._rows(self.edition()).withColumn("n", F.lit(1)))
        change = F.when(F.col("n") > 0, "entered").otherwise("left")
        return (counts.groupBy("report", "genre", "title").agg(F.sum("n").alias("n")).where("n != 0")
                .select("report", "genre", "title", change.alias("change")))
