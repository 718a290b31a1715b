"""Delta loads: raw ``user::movie::rating::epoch`` lines delivered as daily files.

Input rows are ``(file_name, line_no, line)``; a file delivered twice gives
every ``(file_name, line_no)`` twice with the same line, so each key is kept
once.  Parsing is pure column expressions (see ``functions.drops``).

Stateful jobs keep their tables under a folder given by the caller:

* ``ingest_rating_drops`` appends accepted lines of files not seen before to
  a ratings table, writes rejected lines to a quarantine table and records
  ingested files in a ledger.  The run's rows are written to partitions named
  by a run id derived from the set of new files, so a rerun after a crash
  before the ledger commit rewrites the same partitions instead of adding
  rows twice.
* ``CurrentRatingsStore`` keeps the latest rating per user and film as
  numbered versions; merging the same drops again gives the same content.
  A merge reduces and writes only the pairs named by the drops.  When their key
  set is small enough to broadcast (checked by counting it), the stored table
  is never shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparktally.functions.drops import file_day_start, fields, lenient_field, \
    parsed_columns, strip_bom

PARSED_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]
CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "source"]


def distinct_lines(drops: DataFrame) -> DataFrame:
    """Each delivered ``(file_name, line_no)`` once.

    Copies of a line agree in all three columns, so a distinct over them is
    a hash aggregate with map-side combining (keeping one line per key with
    ``first`` would need a sort-based aggregate on the text).
    """
    return drops.select("file_name", "line_no", "line").distinct()


def _checked(drops: DataFrame) -> DataFrame:
    p = parsed_columns(F.col("line"))
    return distinct_lines(drops).select("file_name", "line_no", "line",
                                        *[v.alias(k) for k, v in p.items()])


def parse_rating_drops(drops: DataFrame) -> DataFrame:
    """Typed rows of the well-formed lines, one per delivered line."""
    return _checked(drops).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantine_rating_drops(drops: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, reason)`` for every rejected line."""
    return _checked(drops).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def quarantine_reason_counts(drops: DataFrame) -> DataFrame:
    """``(file_name, reason, lines)``: rejected lines per file and reason."""
    return (quarantine_rating_drops(drops).groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def split_rating_drops(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected lines from one parse of the input."""
    checked = _checked(drops)
    return (checked.where(F.col("reason").isNull()).select(*PARSED_COLUMNS),
            checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def typed_drop_fields(drops: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """The four fields of every line read as integers, null (or 0) when unreadable."""
    parts = fields(strip_bom(F.col("line")))
    return distinct_lines(drops).select(
        "file_name", "line_no",
        lenient_field(parts, 0, "bigint", null_as_zero).alias("user_id"),
        lenient_field(parts, 1, "bigint", null_as_zero).alias("movie_id"),
        lenient_field(parts, 2, "int", null_as_zero).alias("rating"),
        lenient_field(parts, 3, "bigint", null_as_zero).alias("rated_at"))


def late_drop_lines(drops: DataFrame) -> DataFrame:
    """Accepted lines rated before the day of their file, with whole days late."""
    start = file_day_start(F.col("file_name"))
    parsed = parse_rating_drops(drops).withColumn("_start", start)
    return (parsed.where(F.col("rated_at") < F.col("_start"))
            .select("file_name", "line_no", "rated_at",
                    F.floor((F.col("_start") - F.col("rated_at")) / F.lit(86400))
                    .cast("long").alias("days_late")))


def redelivered_drop_files(drops: DataFrame) -> DataFrame:
    """``(file_name, lines, rows, copies)`` for files with repeated lines."""
    return (drops.groupBy("file_name")
            .agg(F.countDistinct("line_no").alias("lines"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > F.col("lines"))
            .withColumn("copies", F.floor(F.col("rows") / F.col("lines")).cast("long")))


# --------------------------------------------------------------------------
# Latest rating per user and film


def _preference(rated_at: Column, source_rank: Column, file_name: Column,
                line_no: Column, rating: Column) -> Column:
    # Greatest wins: a known time beats none, then the later time, a drop
    # beats the snapshot, a later (file, line) beats an earlier one, and
    # between snapshot rows the higher rating.
    return F.struct(rated_at.isNotNull().alias("has_time"),
                    F.coalesce(rated_at, F.lit(0)).alias("t"),
                    source_rank.alias("src"),
                    F.coalesce(file_name, F.lit("")).alias("f"),
                    F.coalesce(line_no, F.lit(-1)).alias("l"),
                    rating.alias("r"))


def upsert_latest_ratings(current: DataFrame, parsed_drops: DataFrame,
                          keep_lineage: bool = False, mark_known: bool = False,
                          keys: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """One row per (user_id, movie_id): the preferred of the current rows and the drops.

    ``current`` has ``(user_id, movie_id, rating, rated_at)`` and optionally
    ``source``, ``file_name`` and ``line_no`` (as kept by the store); rows
    without a source are the snapshot.  The reduction is a max over a
    preference struct, combined map-side, so a hot pair costs nothing extra.
    ``keep_lineage`` also returns the winning row's file and line, and ``mark_known`` in
    ``known`` whether ``current`` had the pair.  With ``rated_at`` among the ``keys``, one rating of
    each time stays.
    """
    def have(c: str, type_name: str, default=None) -> Column:
        return F.col(c) if c in current.columns else F.lit(default).cast(type_name)

    snap = current.where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating", "rated_at",
        have("source", "string", "snapshot").alias("source"),
        have("file_name", "string").alias("file_name"),
        have("line_no", "long").alias("line_no"), F.lit(True).alias("known"))
    drops = parsed_drops.select("user_id", "movie_id", "rating", "rated_at",
                                F.lit("drop").alias("source"), "file_name", "line_no",
                                F.lit(False).alias("known"))
    cands = snap.unionByName(drops)
    rank = F.when(F.col("source") == "drop", F.lit(1)).otherwise(F.lit(0))
    best = cands.groupBy(*keys).agg(F.max(F.struct(
        _preference(F.col("rated_at"), rank, F.col("file_name"), F.col("line_no"),
                    F.col("rating")).alias("k"),
        F.col("rating").alias("rating"), F.col("rated_at").alias("rated_at"),
        F.col("source").alias("source"), F.col("file_name").alias("file_name"),
        F.col("line_no").alias("line_no"))).alias("b"), F.max("known").alias("known"))
    cols = ["b.rating", "b.rated_at", "b.source"]
    if keep_lineage:
        cols += ["b.file_name", "b.line_no"]
    if mark_known:
        cols += ["known"]
    return best.select("user_id", "movie_id", *cols)


def rating_history(snapshot: DataFrame, parsed_drops: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, source, valid_from, valid_to)``: when each rating was the current one.

    A rating holds from its time until the next one of its user and film.  The last has no
    ``valid_to``, and one of unknown time comes first and has no ``valid_from``.
    """
    kept = upsert_latest_ratings(snapshot, parsed_drops, keys=("user_id", "movie_id", "rated_at"))
    order = Window.partitionBy("user_id", "movie_id").orderBy(F.asc_nulls_first("rated_at"))
    return kept.select("user_id", "movie_id", "rating", "source", F.col("rated_at").alias("valid_from"),
                       F.lead("rated_at").over(order).alias("valid_to"))


def ratings_as_of(history: DataFrame, time: int) -> DataFrame:
    """The current ratings as they were at a time, in epoch seconds."""
    began, ended = F.col("valid_from"), F.col("valid_to")
    return (history.where((began.isNull() | (began <= time)) & (ended.isNull() | (ended > time)))
            .select("user_id", "movie_id", "rating", began.alias("rated_at"), "source"))


def latest_snapshot_ratings(snapshot: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) of a snapshot: its preferred rating.

    The same rows as ``upsert_latest_ratings(snapshot, <no drops>)``: a
    known time beats none, then the later time, then the higher rating.
    Snapshot rows carry no strings to compare, so the preference packs into
    one exact decimal, (time rank) * 2^32 + (rating + 2^31) with time rank 0
    for a missing time and ``rated_at + 2^63 + 1`` otherwise.  ``max_by``
    over that number is a hash aggregate combined map-side, where a max
    over a struct would sort every row.  Equal numbers mean equal rating
    and time, so ties need no further rule.
    """
    rated_at, rating = F.col("rated_at"), F.col("rating")
    time_rank = F.when(rated_at.isNull(), F.lit(0).cast("decimal(20,0)")).otherwise(
        rated_at.cast("decimal(20,0)") + F.lit(str(2 ** 63 + 1)).cast("decimal(20,0)"))
    order = (time_rank * F.lit(2 ** 32).cast("decimal(11,0)")
             + (rating.cast("decimal(11,0)") + F.lit(2 ** 31).cast("decimal(11,0)")))
    scored = snapshot.where(rating.isNotNull()).select("user_id", "movie_id", "rating",
                                                       "rated_at", order.alias("_order"))
    best = scored.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "_order").alias("rating"),
        F.max_by("rated_at", "_order").alias("rated_at"))
    return best.select("user_id", "movie_id", "rating", "rated_at",
                       F.lit("snapshot").alias("source"),
                       F.lit(None).cast("string").alias("file_name"),
                       F.lit(None).cast("long").alias("line_no"))


# Largest number of changed (user, film) keys a merge or a read broadcasts.
MAX_BROADCAST_KEYS = 2_000_000
# Share of the table's rows that may lie in changes before a merge writes it whole again.
COMPACT_SHARE = 0.25
# Largest number of new file names a delta load broadcasts.
MAX_BROADCAST_FILES = 1_000_000


class CurrentRatingsStore:
    """The current rating of every (user, film), kept as numbered versions.

    Layout under ``path``: ``data/version=<n>`` holds what version ``n`` wrote and
    ``versions`` lists the versions whose data was written completely.  A merge writes
    only the pairs named by its drops; a reader takes the last whole version and puts the newest
    change of each pair in place of its row; a change without a rating takes the pair away.
    Once the changes add up to
    ``compact_share`` of the table, the merge writes the table whole, and later reads start
    from there.  Older versions are kept, so their readers are not disturbed.

    A merge that fails before its record leaves the store as it was, and a rerun rewrites
    the unrecorded version.
    """

    KEYS = ["user_id", "movie_id"]

    def __init__(self, spark: SparkSession, path: str,
                 max_broadcast_keys: int = MAX_BROADCAST_KEYS,
                 compact_share: float = COMPACT_SHARE):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.versions_path = f"{self.path}/versions"
        self.max_broadcast_keys = max_broadcast_keys
        self.compact_share = compact_share

    def _last(self) -> Row | None:
        try:
            return self.spark.read.parquet(self.versions_path).orderBy(F.desc("version")).first()
        except AnalysisException:
            return None

    def _last_or_raise(self) -> Row:
        last = self._last()
        if last is None:
            raise FileNotFoundError(f"no current-ratings table at {self.path}")
        return last

    def version(self) -> int | None:
        last = self._last()
        return None if last is None else last.version

    def history(self) -> DataFrame:
        """``(version, rows, drops)``: the table's rows after each merge and the files it merged."""
        return self.spark.read.parquet(self.versions_path).select(
            F.col("version").cast("long").alias("version"), "rows", "drops")

    def read(self) -> DataFrame:
        last = self._last_or_raise()
        return self._resolved(last.version, last.base, last.changed)

    def _keys_side(self, keys: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(keys) if rows <= self.max_broadcast_keys else keys

    def _resolved(self, version: int, base: int, changed: int) -> DataFrame:
        columns = [*CURRENT_COLUMNS, "file_name", "line_no"]
        data = self.spark.read.parquet(self.data_path)
        whole = data.where(F.col("version") == base).select(*columns)
        if version == base:
            return whole
        rest = [c for c in columns if c not in self.KEYS]
        newest = (data.where((F.col("version") > base) & (F.col("version") <= version))
                  .groupBy(*self.KEYS).agg(F.max_by(F.struct(*rest), "version").alias("row"))
                  .select(*self.KEYS, "row.*"))
        replaced = self._keys_side(newest.select(*self.KEYS), changed)
        return whole.join(replaced, self.KEYS, "left_anti").unionByName(
            newest.where(F.col("rating").isNotNull()))

    def _write(self, df: DataFrame, version: int, base: int, changed: int,
               files: DataFrame, rows: int = 0) -> None:
        """Write a version.  Changes say in ``known`` whether the table has the pair yet, and are added up
        with its ``rows`` so far, so that the table itself is not read to count them."""
        known = F.col("known") if "known" in df.columns else F.lit(False)
        (df.select(*CURRENT_COLUMNS, "file_name", "line_no", known.alias("known"))
         .withColumn("version", F.lit(version))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(self.data_path))
        written = self.spark.read.parquet(self.data_path).where(F.col("version") == version)
        if version == base:
            rows = written.count()
        else:
            grown = F.col("rating").isNotNull().cast("int") - F.col("known").cast("int")
            rows += written.agg(F.sum(grown)).first()[0] or 0
        (files.agg(F.array_sort(F.collect_set("file_name")).alias("drops"))
         .select(F.lit(version).alias("version"), F.lit(base).alias("base"),
                 F.lit(changed).cast("long").alias("changed"),
                 F.lit(rows).cast("long").alias("rows"), "drops")
         .write.mode("append").parquet(self.versions_path))

    def initialise(self, snapshot: DataFrame) -> None:
        """Start the store, or start it anew as its next version, from a ratings snapshot."""
        version = self.version()
        version = 0 if version is None else version + 1
        self._write(latest_snapshot_ratings(snapshot), version, version, 0,
                    self.spark.createDataFrame([], "file_name string"))

    def merge(self, parsed_drops: DataFrame, files: DataFrame | None = None) -> DataFrame:
        """Merge parsed drops into a new version and return it.

        ``files`` has the column ``file_name`` and names what was delivered, for the record, where
        that is more than the files with accepted lines.
        """
        last, current = self._last_or_raise(), self.read()
        parsed_drops = parsed_drops.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keys = parsed_drops.select(*self.KEYS).distinct()
            named = keys.count()
            keys = self._keys_side(keys, named)
            merged = upsert_latest_ratings(current.join(keys, self.KEYS, "left_semi"),
                                           parsed_drops, keep_lineage=True, mark_known=True)
            version, base, changed = last.version + 1, last.base, last.changed + named
            if changed > self.compact_share * last.rows:
                merged = current.join(keys, self.KEYS, "left_anti").unionByName(merged.drop("known"))
                base, changed = version, 0
            self._write(merged, version, base, changed,
                        parsed_drops if files is None else files, last.rows)
        finally:
            parsed_drops.unpersist()
        return self.read().select(*CURRENT_COLUMNS)

    def merged_files(self) -> DataFrame:
        """``file_name`` of every file that a merge recorded."""
        return self.history().select(F.explode("drops").alias("file_name")).distinct()

    def withdraw(self, file_name: str, remaining: DataFrame) -> DataFrame:
        """Put the next best rating in place of every current one that came from a file.

        ``remaining`` has all ratings without that file: ``(user_id, movie_id, rating, rated_at,
        file_name, line_no)``, the snapshot's without a file.  Only those of the pairs in question
        are reduced, and pairs without another rating leave the table.  Returns ``(user_id, movie_id,
        withdrawn_rating, rating, rated_at, source)``; a file that supplied nothing changes nothing.
        """
        last = self._last_or_raise()
        taken = self.read().where(F.col("file_name") == file_name).select(
            *self.KEYS, F.col("rating").alias("withdrawn_rating"))
        named, version = taken.count(), last.version
        if named:
            rest = remaining.join(self._keys_side(taken.select(*self.KEYS), named), self.KEYS, "left_semi")
            best = upsert_latest_ratings(rest.where(F.col("file_name").isNull()).drop("file_name", "line_no"),
                                         rest.where(F.col("file_name").isNotNull()), keep_lineage=True)
            version += 1
            self._write(taken.join(best, self.KEYS, "left").withColumn("known", F.lit(True)), version,
                        last.base, last.changed + named, self.spark.createDataFrame([], "file_name string"), last.rows)
        changes = self.spark.read.parquet(self.data_path).where(
            (F.col("version") == version) if named else F.lit(False))
        return taken.join(changes.select(*CURRENT_COLUMNS), self.KEYS)


def merge_by_month(store: CurrentRatingsStore, drops: DataFrame) -> None:
    """Merge delivered files month by month, in the order of the month in their names.

    The month is the six digits after the first ``ratings-``; files without one come last.
    """
    mark = F.instr("file_name", "ratings-")
    digits = F.col("file_name").substr(mark + 8, F.lit(6))
    month = F.when((mark > 0) & digits.rlike(r"\A[0-9]{6}\z"), digits).otherwise("none")
    dated = drops.withColumn("_month", month)
    # One value per calendar month, and digits sort before "none".
    for row in dated.select("_month").distinct().orderBy("_month").collect():
        files = dated.where(F.col("_month") == row["_month"])
        store.merge(parse_rating_drops(files), files.select("file_name"))


def _empty_parsed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_name string, line_no bigint, user_id bigint, "
                                     "movie_id bigint, rating int, rated_at bigint")


# --------------------------------------------------------------------------
# The delta-load job


class RatingsDeltaLoad:
    """Append delivered rating files to a ratings table, once per file.

    Layout under ``root``:

    * ``ratings/run=<id>``: the ratings table; the snapshot is run
      ``snapshot`` and each load adds a run with ``file_name`` and ``line_no``
      kept for lineage;
    * ``quarantine/run=<id>``: rejected lines with their reasons;
    * ``ledger/run=<id>``: the files each run ingested, written last;
    * ``withdrawn``: files taken back.

    A file name already in the ledger is not loaded again, so reruns and
    redeliveries add nothing.  The run id is a hash of the new files' names,
    so a run interrupted before its ledger entry is redone into the same
    partitions, replacing its own partial output.  Readers see the snapshot and the
    runs in the ledger only, so what an interrupted run left behind never counts.  Nor do they
    see the rows of withdrawn files, which are not loaded again either.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ratings_path = f"{self.root}/ratings"
        self.quarantine_path = f"{self.root}/quarantine"
        self.ledger_path = f"{self.root}/ledger"
        self.withdrawn_path = f"{self.root}/withdrawn"

    def _overwrite_run(self, df: DataFrame, path: str, run: str) -> None:
        (df.withColumn("run", F.lit(run)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path))

    def initialise(self, snapshot: DataFrame) -> None:
        """Write the existing ratings as the table's first run."""
        self._overwrite_run(snapshot.select("user_id", "movie_id", "rating", "rated_at"),
                            self.ratings_path, "snapshot")

    def _recorded(self, table: DataFrame) -> DataFrame:
        """The rows of the snapshot and of finished runs, without those of withdrawn files."""
        runs = (self._ledger().select("run")
                .unionAll(self.spark.range(1).select(F.lit("snapshot"))).distinct())
        rows = table.join(runs, "run", "left_semi")
        if "file_name" not in rows.columns:
            return rows.withColumns({"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")})
        # Taken back one by one, so there are few.
        return rows.join(F.broadcast(self._withdrawn()), "file_name", "left_anti")

    def ratings_with_files(self) -> DataFrame:
        """All ratings with the file and line they came from, which the snapshot's do not have."""
        table = self.spark.read.option("mergeSchema", "true").parquet(self.ratings_path)
        return self._recorded(table).select("user_id", "movie_id", "rating", "rated_at", "file_name", "line_no")

    def ratings(self) -> DataFrame:
        return self.ratings_with_files().select("user_id", "movie_id", "rating", "rated_at")

    def files(self) -> DataFrame:
        """``file_name`` of every file that was loaded and not taken back."""
        return self._ledger().select("file_name").join(self._withdrawn(), "file_name", "left_anti")

    def _withdrawn(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.withdrawn_path)
        except AnalysisException:
            return self.spark.createDataFrame([], "file_name string")

    def withdraw(self, file_name: str) -> None:
        """Take a file's rows out of the ratings and the quarantine."""
        if self._withdrawn().where(F.col("file_name") == file_name).isEmpty():
            (self.spark.range(1).select(F.lit(file_name).alias("file_name"))
             .write.mode("append").parquet(self.withdrawn_path))

    def quarantine(self) -> DataFrame:
        return self._recorded(self.spark.read.parquet(self.quarantine_path)).select(
            *QUARANTINE_COLUMNS)

    def _ledger(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.ledger_path).select("file_name", "run")
        except AnalysisException:
            return self.spark.createDataFrame([], "file_name string, run string")

    def load(self, drops: DataFrame) -> DataFrame:
        """Load the files of ``drops`` not loaded before; return the rows appended."""
        new_files = drops.select("file_name").distinct().join(self._ledger(), "file_name",
                                                              "left_anti")
        summary = new_files.agg(F.count(F.lit(1)).alias("n"),
                                F.bit_xor(F.xxhash64("file_name")).alias("h")).first()
        if not summary["n"]:
            return _empty_parsed(self.spark)
        run = f"{summary['n']}-{summary['h'] & 0xFFFFFFFFFFFFFFFF:016x}"
        # The count above bounds the new-file list, so it is broadcast when
        # small; the drops are then filtered without a shuffle, and a file
        # holding most of the lines costs no single task more than its splits.
        files = F.broadcast(new_files) if summary["n"] <= MAX_BROADCAST_FILES else new_files
        batch = drops.join(files, "file_name", "left_semi")
        good, bad = split_rating_drops(batch)
        self._overwrite_run(good, self.ratings_path, run)
        self._overwrite_run(bad, self.quarantine_path, run)
        self._overwrite_run(new_files, self.ledger_path, run)
        return (self.spark.read.option("mergeSchema", "true").parquet(self.ratings_path)
                .where(F.col("run") == run).select(*PARSED_COLUMNS))


def ingest_rating_drops(spark: SparkSession, drops: DataFrame, root: str) -> DataFrame:
    """Run one delta load into the tables under ``root``; returns the appended rows."""
    return RatingsDeltaLoad(spark, root).load(drops)


def withdraw_rating_drop(load: RatingsDeltaLoad, store: CurrentRatingsStore, file_name: str) -> DataFrame:
    """Take back one delivered file from the loaded ratings and from the current ones.

    Returns the current ratings that came from it and what is in their place, null where nothing is.  A run
    that stopped half-way is finished by the next one, and after that nothing changes any more.
    """
    load.withdraw(file_name)
    return store.withdraw(file_name, load.ratings_with_files())
