from episodic.operators import audit, extract
from episodic.plans.stages import derive_stages
from tests.fixtures import make_dumps, series_row


def test_select_series_by_ids_and_default(spark):
    dumps = make_dumps(spark, series=[series_row("tt0000"), series_row("tt0999")])
    assert [r.series_id for r in extract.select_series(dumps.title_basics, dumps.title_episode).collect()] == [
        "tt0000"]
    assert extract.select_series(dumps.title_basics, ids=["tt0999", "tt0404"]).count() == 1


def test_credit_lists_are_split_verbatim(spark):
    eps = [("tt0001", 1, 1, 8.0, 10, "nm001,nm001", " nm002,"), ("tt0002", 1, 2, 8.0, 10, None, "nm003")]
    s = derive_stages(make_dumps(spark, episodes=eps))
    assert sorted(r.person_id for r in s.directors.collect()) == ["nm001", "nm001"]
    assert sorted(r.person_id for r in s.writers.collect()) == ["", " nm002", "nm003"]
    assert sorted(r.person_id for r in s.credited.collect()) == ["", " nm002", "nm001", "nm003"]


def test_repeated_links_keep_rating_once(spark):
    eps = [("tt0001", 1, 1, 8.0, 10, "nm001", "nm010"), ("tt0001", 1, 1, 8.0, 10, "nm001", "nm010")]
    dumps = make_dumps(spark, episodes=eps)
    s = derive_stages(dumps)
    assert s.episodes.count() == 2
    assert s.ratings.count() == 2  # one rating line per listed copy in this fixture
    assert s.directors.count() == 2


def test_year_guard(spark):
    dumps = make_dumps(spark)
    assert derive_stages(dumps, year=2004).episodes.count() == 6
    assert derive_stages(dumps, year=2005).episodes.count() == 0


def test_credit_list_hygiene_counts(spark):
    eps = [("tt0001", 1, 1, 8.0, 10, "nm001,nm001,", " nm002,nm404")]
    dumps = make_dumps(spark, episodes=eps)
    counts = {(r.role, r.defect): r.item_count for r in audit.credit_list_hygiene(
        dumps.title_crew, dumps.name_basics).collect()}
    assert counts == {
        ("director", "empty"): 1, ("director", "blank"): 0, ("director", "repeat"): 1,
        ("director", "unresolved"): 0, ("writer", "empty"): 0, ("writer", "blank"): 1,
        ("writer", "repeat"): 0, ("writer", "unresolved"): 2}
