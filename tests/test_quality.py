import pytest

from episodic.functions.stats import exact_mean
from episodic.operators import quality
from episodic.plans.stages import derive_stages
from tests.fixtures import CLEAN_EPISODES, PEOPLE, make_dumps, series_row


def outcome(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def stages(spark, **kw):
    return derive_stages(make_dumps(spark, **kw))


def gate(s, threshold=1000):
    return quality.quality_gate(s.facts, s.requested_ids, s.series, s.episodes, s.ratings, threshold)


def test_clean_data_passes_every_gate(spark):
    s = stages(spark)
    outcomes, warnings = gate(s)
    assert all(r.passed for r in outcomes.collect())
    assert warnings.count() == 0
    assert gate(s, threshold=6000)[1].count() == 6
    quality.credit_quality_gate(s.credited, make_dumps(spark).name_basics)


def with_change(index, **fields):
    rows = [list(r) for r in CLEAN_EPISODES]
    names = ["id", "season", "episode", "rating", "votes", "director", "writer"]
    for key, value in fields.items():
        rows[index][names.index(key)] = value
    return [tuple(r) for r in rows]


def test_rating_range(spark):
    s = stages(spark, episodes=with_change(0, rating=11.0))
    row = outcome(quality.check_rating_range(s.facts))
    assert row.violations == 1 and not row.passed
    assert row.message == "1 row(s) have averageRating outside [1, 10]"
    with pytest.raises(quality.ValidationError, match="averageRating"):
        gate(s)


def test_rating_bounds_null_and_nan(spark):
    eps = with_change(0, rating=1.0)
    eps = [*eps[:1], ("tt0002", 1, 2, 10.0, 5, "nm001", "nm010"), ("tt0003", 1, 3, None, 5, "nm001", "nm010"),
           ("tt0004", 2, 1, float("nan"), 5, "nm001", "nm010")]
    row = outcome(quality.check_rating_range(stages(spark, episodes=eps).facts))
    assert row.violations == 1


def test_duplicate_ids(spark):
    # tt0001 is listed twice in both the episode and the rating dump: 2 x 2 rows
    eps = CLEAN_EPISODES + [CLEAN_EPISODES[0]]
    s = stages(spark, episodes=eps)
    row = outcome(quality.check_unique_ids(s.facts))
    assert row.violations == 3 and "9 facts of 6 episodes" in row.message


def test_votes(spark):
    eps = with_change(0, votes=-1)
    eps[1] = eps[1][:4] + (0,) + eps[1][5:]
    eps[2] = eps[2][:4] + (999,) + eps[2][5:]
    eps[3] = eps[3][:4] + (None,) + eps[3][5:]
    s = stages(spark, episodes=eps)
    assert outcome(quality.check_positive_votes(s.facts)).violations == 2
    listed = [r.votes for r in quality.low_vote_warnings(s.facts).collect()]
    assert listed == [-1, 0, 999]


def test_table_sizes(spark):
    s = stages(spark)
    assert outcome(quality.check_table_sizes(s.requested_ids, s.series, s.episodes, s.ratings, s.facts)).passed
    wrong_year = derive_stages(make_dumps(spark), year=1999)
    row = outcome(quality.check_table_sizes(wrong_year.requested_ids, wrong_year.series, wrong_year.episodes,
                                            wrong_year.ratings, wrong_year.facts))
    assert row.violations == 3 and row.message == "episodes is empty"
    twice = stages(spark, series=[series_row("tt0000"), series_row("tt0000")])
    row = outcome(quality.check_table_sizes(twice.requested_ids, twice.series, twice.episodes, twice.ratings,
                                            twice.facts))
    assert row.violations == 1 and "exactly one" in row.message


def test_several_faults_raise_one_error(spark):
    eps = with_change(0, rating=11.0, votes=-1)
    with pytest.raises(quality.ValidationError) as err:
        gate(stages(spark, episodes=eps))
    assert str(err.value) == ("1 row(s) have averageRating outside [1, 10]; "
                              "1 row(s) have non-positive numVotes")


def test_credits_resolve(spark):
    dumps = make_dumps(spark, people=[p for p in PEOPLE if p[0] != "nm010"])
    s = derive_stages(dumps)
    row = outcome(quality.check_credits_resolve(s.credited, dumps.name_basics))
    assert row.violations == 1
    with pytest.raises(quality.ValidationError):
        quality.credit_quality_gate(s.credited, dumps.name_basics)


@pytest.mark.parametrize("values, mean", [([float("inf"), 5.0], float("inf")), ([1e300, None], 1e300), ([0.1, 0.2], 0.15)])
def test_means_of_any_size(spark, values, mean):
    assert spark.createDataFrame([(v,) for v in values], "rating double").agg(exact_mean("rating")).first()[0] == pytest.approx(mean)
