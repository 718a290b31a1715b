"""Movie-rating reports over a ratings fact table and its user and film dimensions.

Inputs (column names as in the tables):

* ratings ``(user_id, movie_id, rating, rated_at)``: the large fact table,
  skewed (one film can hold a tenth of all rows, one user a few percent);
* raters ``(user_id, gender, age, occupation, zip)``: grows with the ratings;
* films ``(movie_id, title, genres)``: a fixed-size listing.

Plan shape, chosen for scale:

* Dimension joins are plain inner equi-joins.  The films listing is small
  and is broadcast by the optimizer from its statistics; raters grow with the
  data and are shuffle-joined, with adaptive execution splitting hot users.
* Per-film counts are map-side-combined aggregates (one row per film) joined
  back with a broadcast; the films listing bounds their size, which is checked
  before the hint is given.  A window over the film would instead send a hot
  film's rows to one task.
* The reports never need the actively rated rows themselves.  They start
  from rating moments per (film, report keys) (``report_moments``): one
  map-side-combined pass over the ratings, with the film listing joined to
  the sums and the activity threshold applied to them, so the fact table is
  read once, not once for the counts and again for the rows.
* Reports group by title or by genre and title with partial aggregation.
  Genre reports aggregate under the film's whole genre list first and split
  the list only on those aggregates: a list is one value per film, so the
  split touches one row per (key, list) instead of every rating, and the
  rows it multiplies are partial sums that merge exactly.
  Means are the exact integer sum over the count; deviations come from exact
  integer moments (see ``functions.stats``), so ties and top-k cuts are the
  same on every run.
* Per-group top-k uses ``row_number`` under a limit, which Spark plans as a
  window group limit; whole-table top-k is a bounded take-ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.stats import count_mean_dev, finish_count_mean_dev, \
    mean_from_moments, merge_moments, moments, pop_stddev_from_moments
from sparktally.functions.text import pipe_list
from sparktally.operators.relational import (
    group_count,
    has_at_most,
    join_dimensions,
    top_k,
    top_k_per_group,
)

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
USER_COLUMNS = ["gender", "age", "occupation", "zip"]
FILM_COLUMNS = ["title", "genres"]
JOINED_COLUMNS = RATING_COLUMNS + USER_COLUMNS + FILM_COLUMNS
AGE_BRACKETS = (1, 18, 25, 35, 45, 50, 56)
GENDERS = ("M", "F")

# Largest number of rows a per-film side table may have to be broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def check_count(name: str, value) -> int:
    """Validate an integer parameter (min_ratings, top, div, k)."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {value!r}")
    return value


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` is small enough to bound a broadcast side."""
    return has_at_most(df, max_rows)


def _maybe_broadcast(side: DataFrame, bounded: bool) -> DataFrame:
    return F.broadcast(side) if bounded else side


def genre_pieces(df: DataFrame, col: str = "genres", out: str = "genre") -> DataFrame:
    """One row per piece of the pipe-separated genre list, the list dropped."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, F.explode(pipe_list(F.col(col))).alias(out))


# --------------------------------------------------------------------------
# Shared intermediates


def rating_dims_join(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings with a non-null score, paired with every matching user and film row.

    Ratings of unknown users or films drop out; repeated dimension ids
    multiply rows.  Columns are taken unchanged.
    """
    scored = ratings.select(*RATING_COLUMNS).where(F.col("rating").isNotNull())
    joined = join_dimensions(scored, [(films.select("movie_id", *FILM_COLUMNS), "movie_id"),
                                      (raters.select("user_id", *USER_COLUMNS), "user_id")])
    return joined.select(*JOINED_COLUMNS)


def joined_rows_per_film(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """``(movie_id, numRatings)``: how many rows of ``rating_dims_join`` each film has.

    Only ids are read.  Ratings are counted per film before the listings join the
    counts, and a film listed twice has its count doubled.
    """
    known = (ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id")
             .join(raters.select("user_id"), "user_id"))
    listings = group_count(films.select("movie_id"), "movie_id", "listings")
    return (group_count(known, "movie_id", "n").join(listings, "movie_id")
            .select("movie_id", (F.col("n") * F.col("listings")).alias("numRatings")))


def ratings_with_movie_count(joined: DataFrame, films: DataFrame | None = None,
                             counts: DataFrame | None = None) -> DataFrame:
    """Every joined row with ``numRatings``, the joined rows of its film.

    ``counts`` are those of ``joined_rows_per_film``; without them the joined rows are
    counted.  They are broadcast back when the films listing, which bounds them, is small
    enough.
    """
    return actively_rated(joined, films, 0, counts)


def actively_rated(joined: DataFrame, films: DataFrame | None = None,
                   min_ratings: int = 100, counts: DataFrame | None = None) -> DataFrame:
    """Joined rows of films with at least ``min_ratings`` joined rows.

    The threshold applies per film id, so two ids sharing a title pass or
    fail separately.  ``counts`` is as for ``ratings_with_movie_count``.
    """
    check_count("min_ratings", min_ratings)
    if counts is None:
        counts = group_count(joined, "movie_id", "numRatings")
    counts = counts.where(F.col("numRatings") >= min_ratings)
    bounded = films is not None and fits_broadcast(films)
    return (joined.join(_maybe_broadcast(counts, bounded), "movie_id")
            .select(*JOINED_COLUMNS, "numRatings"))


# --------------------------------------------------------------------------
# Rating moments: the small aggregates every report is built from



def rating_moments(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, _m_n, _m_s, _m_ss)``: count, sum and sum of squares of ``rating``.

    Rows with a null rating are not counted.
    """
    return rows.groupBy(*keys).agg(*moments("rating"))


def report_moments(ratings: DataFrame, raters: DataFrame, films: DataFrame,
                   user_keys: Sequence[str] = ("gender",),
                   film_keys: Sequence[str] = ("title", "genres"),
                   min_ratings: int = 100) -> DataFrame:
    """Rating moments per (movie_id, film keys, user keys) of actively rated films.

    The same numbers as aggregating the actively rated joined rows, planned
    for a large fact table:

    * ratings meet the raters (the join that grows with the data) and are
      summed per (film id, user keys) at once, map-side;
    * the film listing joins those sums, not the rating rows, so a film
      listed twice contributes its sums twice, exactly as its joined rows
      would, and ratings of unknown films drop out;
    * a film's joined-row count is the sum of its groups' counts, so the
      activity threshold is a window over the aggregate: a window partition
      holds one film's few groups, never its rating rows, and a hot film
      costs no more than any other.
    """
    check_count("min_ratings", min_ratings)
    user_keys, film_keys = list(user_keys), list(film_keys)
    scored = ratings.select("user_id", "movie_id", "rating").where(F.col("rating").isNotNull())
    rated = scored.join(raters.select("user_id", *user_keys), "user_id")
    per_film = rating_moments(rated, ["movie_id", *user_keys])
    listed = per_film.join(films.select("movie_id", *film_keys), "movie_id")
    rows = F.sum("_m_n").over(Window.partitionBy("movie_id"))
    return (listed.withColumn("_rows", rows).where(F.col("_rows") >= min_ratings)
            .select("movie_id", *film_keys, *user_keys, "_m_n", "_m_s", "_m_ss"))


def means_by_label(m: DataFrame, keys: Sequence[str], label: str, labels: Sequence,
                   names: Sequence[str] | None = None) -> DataFrame:
    """Mean rating per key for each label in a fixed list, side by side.

    ``m`` holds rating moments; moments whose ``label`` is not in the list
    are ignored, and a label without ratings gives null.  The mean is the
    exact sum over the count.
    """
    outs = list(names or [str(x) for x in labels])
    aggs = []
    for x, name in zip(labels, outs):
        hit = F.col(label) == F.lit(x)
        aggs += [F.sum(F.when(hit, F.col("_m_n"))).alias(f"_n_{name}"),
                 F.sum(F.when(hit, F.col("_m_s"))).alias(f"_s_{name}")]
    wide = m.groupBy(*keys).agg(*aggs)
    return wide.select(*keys, *[
        (F.col(f"_s_{n}").cast("double") / F.col(f"_n_{n}").cast("double")).alias(n)
        for n in outs])


def ratings_by_gender_from_moments(m: DataFrame) -> DataFrame:
    """``(title, M, F)`` from moments keyed by at least title and gender."""
    return means_by_label(m, ["title"], "gender", GENDERS)


def genre_title_stats_from_moments(m: DataFrame) -> DataFrame:
    """``(genre, title, numRatings, rating, devRating)`` from moments keyed by title and genres.

    Only the aggregated rows are split into genre pieces; their moments are
    merged per (genre, title), and a genre listed twice counts twice.
    """
    merged = genre_pieces(m.select("title", "genres", "_m_n", "_m_s", "_m_ss")) \
        .groupBy("genre", "title").agg(*merge_moments())
    return finish_count_mean_dev(merged)


# --------------------------------------------------------------------------
# The five gender and genre reports


def ratings_by_gender(active: DataFrame) -> DataFrame:
    """``(title, M, F)``: mean rating per title from raters labelled exactly M or F."""
    return ratings_by_gender_from_moments(rating_moments(active, ["title", "gender"]))


def top_female(by_gender: DataFrame, top: int = 10) -> DataFrame:
    """``(title, rating)``: the ``top`` titles by female mean (missing as 0.0)."""
    check_count("top", top)
    rated = by_gender.select("title", F.coalesce(F.col("F"), F.lit(0.0)).alias("rating"))
    return top_k(rated, [F.desc("rating"), F.asc("title")], top)


def gender_disagreements(by_gender: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """``(title, M, F, diff)`` ordered by the signed ``F - M``, smallest first.

    A missing side counts as ``missing`` (0.0, as the report has always
    done); pass ``None`` to leave ``diff`` null instead.
    """
    def side(c: str) -> Column:
        return F.col(c) if missing is None else F.coalesce(F.col(c), F.lit(float(missing)))

    return (by_gender.select("title", "M", "F", (side("F") - side("M")).alias("diff"))
            .orderBy(F.asc("diff"), F.asc("title")))


def genre_title_stats(active: DataFrame) -> DataFrame:
    """``(genre, title, numRatings, rating, devRating)`` per genre piece and title.

    Moments are summed per (title, genre list), the lists split, and the
    moments merged per (genre, title); a genre listed twice counts twice.
    """
    return genre_title_stats_from_moments(rating_moments(active, ["title", "genres"]))


def top_rated_by_genre(stats: DataFrame, top: int = 10) -> DataFrame:
    """Per genre, the ``top`` titles by mean rating, ties to the smaller title."""
    check_count("top", top)
    return top_k_per_group(stats, "genre", [F.desc("rating"), F.asc("title")], top)


def most_diverse_by_genre(stats: DataFrame, div: int = 5) -> DataFrame:
    """Per genre, the ``div`` titles with the largest deviation, ties to the smaller title."""
    check_count("div", div)
    return top_k_per_group(stats, "genre", [F.desc("devRating"), F.asc("title")], div)


# --------------------------------------------------------------------------
# Further reports over the actively rated rows


def ratings_by_age_group(active: DataFrame) -> DataFrame:
    """``(title, age_1 .. age_56)``: mean rating per title and age bracket."""
    return ratings_by_age_group_from_moments(rating_moments(active, ["title", "age"]))


def ratings_by_age_group_from_moments(m: DataFrame) -> DataFrame:
    """``(title, age_1 .. age_56)`` from moments keyed by at least title and age."""
    return means_by_label(m, ["title"], "age", AGE_BRACKETS,
                          names=[f"age_{a}" for a in AGE_BRACKETS])


def top_rated_by_occupation(active: DataFrame, top: int = 10) -> DataFrame:
    """``(occupation, rank, title, numRatings, rating)``, best ``top`` per occupation."""
    return top_rated_by_occupation_from_moments(
        rating_moments(active, ["occupation", "title"]), top)


def top_rated_by_occupation_from_moments(m: DataFrame, top: int = 10) -> DataFrame:
    """Best ``top`` titles per occupation from moments keyed by occupation and title."""
    check_count("top", top)
    groups = (m.where(F.col("occupation").isNotNull())
              .groupBy("occupation", "title")
              .agg(F.sum("_m_n").alias("numRatings"), F.sum("_m_s").alias("_s"))
              .withColumn("rating", F.col("_s").cast("double") / F.col("numRatings"))
              .drop("_s"))
    ranked = top_k_per_group(groups, "occupation", [F.desc("rating"), F.asc("title")], top,
                             rank_col="rank")
    return ranked.select("occupation", F.col("rank").cast("int").alias("rank"), "title",
                         "numRatings", "rating")


def gender_gap_by_genre(active: DataFrame) -> DataFrame:
    """``(genre, M, F, diff)``: mean rating per genre by gender and ``F - M``.

    Rows are summed per (genre list, gender) before the lists are split.
    """
    return gender_gap_by_genre_from_moments(rating_moments(active, ["genres", "gender"]))


def gender_gap_by_genre_from_moments(m: DataFrame) -> DataFrame:
    """``(genre, M, F, diff)`` from moments keyed by at least genres and gender."""
    pieces = genre_pieces(m.select("genres", "gender", "_m_n", "_m_s"))
    return (means_by_label(pieces, ["genre"], "gender", GENDERS)
            .withColumn("diff", F.col("F") - F.col("M")))


# --------------------------------------------------------------------------
# Reports over all joined rows


def rated_genre_lists(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """``(user_id, genres, n, s)``: joined rows and their rating sum per user and genre list.

    A user's ratings are summed per genre list before they meet the raters, so a user with a
    large share of all ratings brings a few rows to that join.  A user registered twice
    counts twice, as in the joined rows.
    """
    listed = (ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
              .join(films.select("movie_id", "genres"), "movie_id"))
    per_list = listed.groupBy("user_id", "genres").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("long")).alias("s"))
    registered = group_count(raters.select("user_id"), "user_id", "copies")
    return per_list.join(registered, "user_id").select(
        "user_id", "genres", (F.col("n") * F.col("copies")).alias("n"),
        (F.col("s") * F.col("copies")).alias("s"))


def genre_popularity(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """``(genre, numRatings, raters, films, rating)`` per genre piece.

    The sums per user and genre list are split into genres and merged per
    (genre, user): one row per genre and rater, which the final count turns
    into distinct raters.  Distinct films come from the ids of films that a
    known user rated.  No step holds a genre's rows in one place.
    """
    per_user = rated_genre_lists(ratings, raters, films)
    rated = (ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id")
             .join(raters.select("user_id"), "user_id", "left_semi").select("movie_id").distinct())
    by_user = (genre_pieces(per_user).groupBy("genre", "user_id")
               .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
               .groupBy("genre")
               .agg(F.sum("n").alias("numRatings"), F.count(F.lit(1)).alias("raters"),
                    F.sum("s").alias("s")))
    by_film = (genre_pieces(films.select("genres", "movie_id").join(rated, "movie_id"))
               .groupBy("genre").agg(F.countDistinct("movie_id").alias("films")))
    return by_user.join(by_film, "genre").select(
        "genre", "numRatings", "raters", "films",
        (F.col("s").cast("double") / F.col("numRatings")).alias("rating"))


def monthly_genre_ratings(joined: DataFrame) -> DataFrame:
    """``(month, genre, numRatings, rating)`` by UTC calendar month of ``rated_at``."""
    dated = joined.where(F.col("rated_at").isNotNull()).select(
        F.trunc(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")),
                "month").alias("month"),
        "genres", "rating")
    per_list = dated.groupBy("month", "genres").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("long")).alias("s"))
    return (genre_pieces(per_list).groupBy("month", "genre")
            .agg(F.sum("n").alias("numRatings"), F.sum("s").alias("s"))
            .select("month", "genre", "numRatings",
                    (F.col("s").cast("double") / F.col("numRatings")).alias("rating")))


STARS = tuple(f"stars_{s}" for s in range(1, 6))


def _star_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    in_range = df.where(F.col("rating").between(1, 5))
    return in_range.groupBy(*keys).agg(*[
        F.count(F.when(F.col("rating") == s, F.lit(1))).alias(f"stars_{s}")
        for s in range(1, 6)])


def rating_histogram_by_genre(joined: DataFrame) -> DataFrame:
    """``(genre, stars_1 .. stars_5)``: ratings per star value, in-range only.

    Star counts are taken per genre list, then split and summed per genre.
    """
    per_list = _star_columns(joined.select("genres", "rating"), ["genres"])
    return genre_pieces(per_list).groupBy("genre").agg(
        *[F.sum(c).alias(c) for c in STARS])


def release_year_stats(joined: DataFrame) -> DataFrame:
    """``(year, numRatings, films, rating, devRating)`` by the title's ``(YYYY)`` ending.

    Moments are summed per (film, title) first, so the year is read once
    per film listing rather than once per rating.
    """
    per_film = joined.groupBy("movie_id", "title").agg(*moments("rating"))
    trimmed = F.regexp_replace(F.col("title"), r"^\s+|\s+\z", "")
    year = F.regexp_extract(trimmed, r"\(([0-9]{4})\)\z", 1)
    dated = per_film.withColumn("year", F.when(year != "", year.cast("int")))
    merged = dated.groupBy("year").agg(*merge_moments(),
                                       F.countDistinct("movie_id").alias("films"))
    return finish_count_mean_dev(merged).select(
        "year", "numRatings", "films", "rating", "devRating")


def favourite_genre_per_user(ratings: DataFrame, raters: DataFrame,
                             films: DataFrame) -> DataFrame:
    """``(user_id, genre, numRatings, share)``: each user's most rated genre.

    Counts per (user, genre) are map-side combined; each user then has one
    small row per genre, reduced by a minimum over (-count, genre).
    """
    per_list = rated_genre_lists(ratings, raters, films).drop("s")
    per_genre = (genre_pieces(per_list)
                 .groupBy("user_id", "genre").agg(F.sum("n").alias("n")))
    best = per_genre.groupBy("user_id").agg(
        F.sum("n").alias("total"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("genre").alias("genre"))).alias("b"))
    return best.select("user_id", F.col("b.genre").alias("genre"),
                       (-F.col("b.neg")).alias("numRatings"),
                       ((-F.col("b.neg")) / F.col("total")).alias("share"))


def genre_pairs(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """``(genre_a, genre_b, films, numRatings)`` for genres listed together.

    Each film listing's distinct non-empty genres form their pairs inside
    the row (a listing names few genres).  Ratings are first counted per film
    id, so the pairs meet one count per film, not the rating rows.
    """
    per_film = (ratings.where(F.col("rating").isNotNull())
                .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))
    genres = F.array_sort(F.array_distinct(F.filter(pipe_list(F.col("genres")),
                                                    lambda g: g != "")))
    listed = films.select("movie_id", genres.alias("g"))
    pairs = F.flatten(F.transform(
        F.col("g"),
        lambda a, i: F.transform(F.slice(F.col("g"), i + 2, F.size(F.col("g"))),
                                 lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = (listed.join(per_film, "movie_id", "left")
                .select(F.explode(pairs).alias("p"), F.coalesce(F.col("n"), F.lit(0)).alias("n")))
    return exploded.groupBy(F.col("p.genre_a").alias("genre_a"),
                            F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("films"), F.sum("n").cast("long").alias("numRatings"))


def most_rated_films(joined: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, movie_id, title, numRatings)``: the ``k`` films with most joined rows."""
    check_count("k", k)
    counts = group_count(joined.select("movie_id"), "movie_id", "numRatings")
    best = top_k(counts, [F.desc("numRatings"), F.asc("movie_id")], k)
    titles = films.groupBy("movie_id").agg(F.min("title").alias("title"))
    # ``best`` holds at most k rows; the window numbers only those.
    ranked = best.join(titles, "movie_id").select(
        F.row_number().over(Window.orderBy(F.desc("numRatings"), F.asc("movie_id")))
        .cast("int").alias("rank"),
        "movie_id", "title", "numRatings")
    return ranked


# --------------------------------------------------------------------------
# Reports over the raw tables


def film_genres(films: DataFrame) -> DataFrame:
    """``(movie_id, title, genre)``: one row per piece of each listing's genres."""
    return genre_pieces(films.select("movie_id", "title", "genres"))


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """``(movie_id, rows)``: all rating rows per film id, dirty rows included."""
    return group_count(ratings.select("movie_id"), "movie_id", "rows")


def rating_stats_per_movie(ratings: DataFrame) -> DataFrame:
    """``(movie_id, numRatings, rating, devRating)`` over non-null scores."""
    scored = ratings.select("movie_id", "rating").where(F.col("rating").isNotNull())
    return count_mean_dev(scored.groupBy("movie_id"), "rating")


def star_histogram_by_movie(ratings: DataFrame) -> DataFrame:
    """``(movie_id, stars_1 .. stars_5)`` over in-range scores."""
    return _star_columns(ratings.select("movie_id", "rating"), ["movie_id"])


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per user: count, distinct films, mean, deviation, first and last time."""
    scored = ratings.where(F.col("rating").isNotNull())
    out = scored.groupBy("user_id").agg(
        *moments("rating"),
        F.countDistinct("movie_id").alias("films"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"))
    return out.select("user_id", F.col("_m_n").alias("numRatings"), "films",
                      mean_from_moments().alias("rating"),
                      pop_stddev_from_moments().alias("devRating"),
                      "first_at", "last_at")


# --------------------------------------------------------------------------
# Estimates


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(movie_id, raters)``: HyperLogLog++ estimate of distinct users per film.

    Sketches combine map-side, so a hot film costs one sketch per task.
    """
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("raters"))


def approx_rating_quantiles_by_genre(joined: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(genre, p50, p90)``: median and 90th percentile rating of each genre.

    Ratings take few distinct values, so the rows are counted per (genre
    list, rating), split into genres and summed into a histogram with one
    row per genre and rating value.  A running count over that histogram
    finds the values at ranks ``ceil(0.5 n)`` and ``ceil(0.9 n)`` exactly,
    well inside the error an ``accuracy`` quantile sketch would allow;
    the work after the first aggregate no longer grows with the ratings.
    """
    if accuracy <= 0:
        raise ValueError("accuracy must be positive")
    per_list = joined.groupBy("genres", "rating").agg(F.count(F.lit(1)).alias("n"))
    hist = genre_pieces(per_list).groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("genre").orderBy("rating")
    cum = hist.select("genre", "rating",
                      F.sum("n").over(w.rowsBetween(Window.unboundedPreceding,
                                                    Window.currentRow)).alias("upto"),
                      F.sum("n").over(Window.partitionBy("genre")).alias("total"))

    def at(q: float) -> Column:
        rank = F.ceil(F.col("total") * F.lit(q))
        return F.min(F.when(F.col("upto") >= rank, F.col("rating")))

    return cum.groupBy("genre").agg(at(0.5).cast("int").alias("p50"),
                                    at(0.9).cast("int").alias("p90"))


def sampled_mean_rating_by_genre(joined: DataFrame, fraction: float = 0.01,
                                 seed: int | None = 17) -> DataFrame:
    """``(genre, sampled, rating)`` from an independent Bernoulli sample of rows."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    kept = joined.select("genres", "rating").sample(withReplacement=False,
                                                   fraction=fraction, seed=seed)
    return genre_pieces(kept).groupBy("genre").agg(
        F.count(F.lit(1)).alias("sampled"), F.avg("rating").alias("rating"))
