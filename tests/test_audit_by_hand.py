"""Audits and listings on a few made-up rows, with results worked out by hand."""

from episodic.operators import audit, people
from episodic.sources.schemas import TITLE_EPISODE, TITLE_RATINGS

TITLES = "tconst string, primaryTitle string"


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns or df.columns).collect()), key=str)


def links(spark, *listed):
    return spark.createDataFrame(listed, TITLE_EPISODE)


def test_repeated_and_conflicting_dump_lines(spark):
    ratings = spark.createDataFrame([("a", 5.0, 1), ("a", 5.0, 1), ("b", None, 1), ("b", None, 1), ("c", 5.0, 1),
                                     ("c", 5.0, 2), ("d", float("nan"), 1), ("d", float("nan"), 1)], TITLE_RATINGS)
    found = audit.dump_line_audit({"title_ratings": ratings})
    assert rows(found, "row_count", "distinct_rows", "distinct_ids", "conflicting_ids") == [(8, 5, 4, 1)]
    assert rows(audit.dump_line_audit({"title_ratings": ratings.limit(0)})) == [("title_ratings", 0, 0, 0, 0)]


def test_positions_listed_under_several_ids(spark):
    listed = links(spark, ("e2", "s", 1, 1), ("e1", "s", 1, 1), ("e1", "s", 1, 1), ("e3", "s", 1, 2), ("e3", "s", 1, 2),
                   ("e4", "s", None, 1), ("e5", "s", None, 1), ("e6", "t", 1, 1))
    assert [(r.series_id, r.season, r.episode, r.id_count, r.episode_ids)
            for r in audit.duplicate_episode_entries(listed).collect()] == [("s", 1, 1, 2, ["e1", "e2"])]


def test_orphans(spark):
    listed = links(spark, ("e1", "known", 1, 1), ("e2", "lost", 1, 1), ("e2", "lost", 1, 1), ("e3", "lost", 1, 2))
    titles = spark.createDataFrame([("known", "A"), ("film", "B")], TITLES)
    ratings = spark.createDataFrame([("film", 5.0, 1), ("e3", 5.0, 1), ("gone", 5.0, 1), ("gone", 6.0, 1)], TITLE_RATINGS)
    assert rows(audit.orphan_episodes(listed, titles), "series_id", "episode_rows", "episode_ids") == [("lost", 3, 2)]
    assert rows(audit.orphan_ratings(ratings, titles, listed), "title_id", "row_count") == [("gone", 2)]


def test_unrated_episodes_lack_a_line_not_a_value(spark):
    episodes = spark.createDataFrame([("s", "e1"), ("s", "e1"), ("s", "e2"), ("s", "e3"), ("t", "e4")],
                                     "series_id string, episode_id string")
    ratings = spark.createDataFrame([("e1", 5.0, 1), ("e1", 5.0, 1), ("e2", None, None), ("e4", 7.0, 1)], TITLE_RATINGS)
    assert rows(audit.unrated_episodes(episodes, ratings), "series_id", "episodes", "unrated") == [("s", 3, 1), ("t", 1, 0)]


def test_rating_flags(spark):
    nan = float("nan")
    ratings = spark.createDataFrame([("low", 0.9, 5), ("edge", 1.0, 1), ("top", 10.0, 0), ("high", 10.1, -1),
                                     ("none", None, None), ("nan", nan, 3)], TITLE_RATINGS)
    found = {row.title_id: (row.bad_rating, row.bad_votes) for row in audit.flag_ratings(ratings).collect()}
    assert found == {"low": (True, False), "edge": (False, False), "top": (False, True), "high": (True, True),
                     "none": (False, False), "nan": (True, False)}


def test_career_spans_the_start_years_of_rated_series(spark):
    credit = "episode_id string, person_id string"
    directors = spark.createDataFrame([("e1", "p"), ("e2", "p"), ("e9", "p"), ("e3", "q")], credit)
    writers = spark.createDataFrame([("e1", "p"), ("e3", "p")], credit)
    facts = spark.createDataFrame([("s", "e1", 5.0), ("s", "e2", 6.0), ("t", "e3", 7.0)],
                                  "series_id string, episode_id string, rating double")
    series = spark.createDataFrame([("s", 2001), ("t", None)], "series_id string, start_year int")
    # p directed and wrote e1, which are two credits; e9 has no rating line.
    assert rows(people.person_career(directors, writers, facts, series), "person_id", "series_count", "credit_count",
                "first_series_year", "last_series_year") == [("p", 2, 4, 2001, 2001), ("q", 1, 1, None, None)]
