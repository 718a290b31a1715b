"""The ratings job on a four-film case written here, checked value by value.

It covers orphan keys, the inclusive threshold, a missing pivot cell, zero
deviation, several genres per film and a title that needs CSV quoting.
"""

from __future__ import annotations

import math

import pytest

from sparktally.plans import jobs as J
from sparktally.plans import ratings as R
from sparktally.sources.sinks import read_csv

USERS = ["1::F::25::4::01234", "2::M::35::7::99999-1234", "3::F::18::0::55555",
         "4::M::56::13::10001"]
MOVIES = ["10::Alpha: Part II, The (1999)::Action|Sci-Fi", "20::Café (2000)::Drama",
          "30::Gamma (1998)::Action|Drama", "40::Delta (1997)::Drama"]
RATINGS = ["1::10::5::1000000001", "2::10::3::1000000002", "3::10::4::1000000003",
           "4::10::2::1000000004", "1::20::2::1000000005", "2::20::4::1000000006",
           "2::30::5::1000000007", "4::30::5::1000000008", "1::40::5::1000000009",
           "9::40::5::1000000010", "1::99::3::1000000011"]
ALPHA, CAFE, GAMMA = "Alpha: Part II, The (1999)", "Café (2000)", "Gamma (1998)"


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    root = tmp_path_factory.mktemp("dat")
    paths = {}
    for name, lines in (("users", USERS), ("movies", MOVIES), ("ratings", RATINGS)):
        path = root / f"{name}.dat"
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        paths[name] = str(path)
    return paths


@pytest.fixture(scope="module")
def tables(spark, files):
    return J.read_ratings_files(spark, files["ratings"], files["users"], files["movies"])


@pytest.fixture(scope="module")
def active(tables):
    joined = R.rating_dims_join(tables["ratings"], tables["users"], tables["movies"])
    assert joined.count() == 9
    return R.actively_rated(joined, tables["movies"], min_ratings=2)


def test_threshold_counts_known_users_only(active):
    assert active.count() == 8
    assert {r.title for r in active.collect()} == {ALPHA, CAFE, GAMMA}


def test_ratings_by_gender_and_disagreements(active):
    by_gender = R.ratings_by_gender(active)
    got = {r.title: (r.M, r.F) for r in by_gender.collect()}
    assert got == {ALPHA: (2.5, 4.5), CAFE: (4.0, 2.0), GAMMA: (5.0, None)}
    diffs = [(r.title, r.diff) for r in R.gender_disagreements(by_gender).collect()]
    assert diffs == [(GAMMA, -5.0), (CAFE, -2.0), (ALPHA, 2.0)]
    top = [r.title for r in R.top_female(by_gender, top=2).collect()]
    assert top == [ALPHA, CAFE]


def test_genre_stats_and_top_k(active):
    stats = R.genre_title_stats(active)
    alpha = {(r.genre, r.numRatings, r.rating, round(r.devRating, 6))
             for r in stats.collect() if r.title == ALPHA}
    assert alpha == {("Action", 4, 3.5, 1.118034), ("Sci-Fi", 4, 3.5, 1.118034)}
    gamma = [r for r in stats.collect() if r.title == GAMMA]
    assert {r.devRating for r in gamma} == {0.0}
    top = {}
    for r in R.top_rated_by_genre(stats, top=2).collect():
        top.setdefault(r.genre, []).append(r.title)
    assert {g: sorted(t) for g, t in top.items()} == {
        "Action": sorted([GAMMA, ALPHA]), "Drama": sorted([GAMMA, CAFE]), "Sci-Fi": [ALPHA]}
    diverse = {r.genre: r.title for r in R.most_diverse_by_genre(stats, div=1).collect()}
    assert diverse == {"Action": ALPHA, "Drama": CAFE, "Sci-Fi": ALPHA}


def test_whole_job_writes_five_reports(spark, files, tmp_path):
    out = str(tmp_path / "reports")
    counts = J.movie_rating_reports(spark, files["ratings"], files["users"], files["movies"],
                                    out, min_ratings=2, top=2, div=1)
    assert {r.report: r.rows for r in counts.collect()} == {
        "ratingsByGender": 3, "topFemale": 2, "genderDisagreements": 3,
        "topRatedByGenre": 5, "mostDiverseByGenre": 3}
    text = (tmp_path / "reports" / "genderDisagreements.csv")
    part = next(p for p in text.iterdir() if p.name.startswith("part-"))
    lines = part.read_text(encoding="utf-8").splitlines()
    assert lines[0] == "title,M,F,diff"
    assert lines[1].startswith("Gamma (1998),5.0,,")
    assert lines[3].startswith('"Alpha: Part II, The (1999)"')
    back = read_csv(spark, f"{out}/ratingsByGender.csv", "title string, M double, F double")
    assert {r.title for r in back.collect()} == {ALPHA, CAFE, GAMMA}
    # A second run replaces the earlier reports.
    J.movie_rating_reports(spark, files["ratings"], files["users"], files["movies"], out,
                           min_ratings=2, top=2, div=1)


def test_empty_reports_keep_their_header(spark, files, tmp_path):
    out = str(tmp_path / "reports")
    counts = J.movie_rating_reports(spark, files["ratings"], files["users"], files["movies"],
                                    out, min_ratings=1000)
    assert {r.rows for r in counts.collect()} == {0}
    part = next(p for p in (tmp_path / "reports" / "topFemale.csv").iterdir()
                if p.name.startswith("part-"))
    assert part.read_text(encoding="utf-8").splitlines() == ["title,rating"]


@pytest.mark.parametrize("bad", [-1, 2.5, "10", True])
def test_bad_parameters_raise(active, bad):
    with pytest.raises(ValueError):
        R.top_female(R.ratings_by_gender(active), top=bad)


def test_population_deviation_matches_definition(spark):
    values = [1, 2, 2, 5, 4, 4, 3]
    df = spark.createDataFrame([("t", "g", v) for v in values], "title string, genres string, rating int")
    stats = R.genre_title_stats(df).collect()[0]
    mean = sum(values) / len(values)
    dev = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    assert stats.numRatings == len(values)
    assert stats.rating == pytest.approx(mean, rel=1e-15)
    assert stats.devRating == pytest.approx(dev, rel=1e-12)
