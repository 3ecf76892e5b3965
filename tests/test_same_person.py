"""Pairs of people with nearly the same name, compared with a version that tries all pairs."""

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from episodic.operators import same_person
from episodic.operators.same_person import probable_same_person
from episodic.plans.stages import derive_stages
from episodic.sources.schemas import NAME_BASICS
from episodic.sources.tables import load_dumps


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(credits, people):
    """``credits`` are (series_id, person_id), ``people`` are (person_id, name, born)."""
    known = {person: (" ".join(name.lower().split()), born) for person, name, born in people if name and name.strip()}
    shared = defaultdict(set)
    for series in {series for series, _ in credits}:
        members = sorted({person for other, person in credits if other == series and person in known})
        for a, b in combinations(members, 2):
            shared[a, b].add(series)
    found = set()
    for (a, b), series in shared.items():
        (name, born), (other, other_born) = known[a], known[b]
        longest = max(len(name), len(other))
        if 20 * abs(len(name) - len(other)) <= 3 * longest and (None in (born, other_born) or born == other_born):
            edits = edits_between(name, other)
            if 20 * edits <= 3 * longest:
                found.add((a, b, edits, len(series)))
    return found


def found_pairs(spark, credits, people):
    # Every series has one episode, named like it.
    writers = spark.createDataFrame(credits, "episode_id string, person_id string")
    episodes = spark.createDataFrame([(series, series) for series in {series for series, _ in credits}], "episode_id string, series_id string")
    names = spark.createDataFrame([(*person, None, None, None) for person in people], NAME_BASICS)
    rows = probable_same_person(writers.limit(0), writers, episodes, names).collect()
    assert len({(r.person_id, r.other_id) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_spelling_birth_years_and_series(spark):
    # Made-up people.
    people = [("a", "Marianne Oldfield", 1950), ("b", " MARIANE  Oldfield ", None), ("c", "Marianne Oldfeld", 1951),
              ("d", "Marianne Oldfield", 1950), ("e", "Ann", None), ("f", "Anne", None), ("g", "ann", None),
              ("h", None, None), ("i", "  ", None), ("j", "", None)]
    credits = [("s1", p) for p in "abcefghij"] + [("s2", p) for p in "ab"] + [("s3", "d"), ("s1", "a"), ("s1", "")]
    assert found_pairs(spark, credits, people) == {("a", "b", 1, 2), ("b", "c", 2, 1), ("e", "g", 0, 1)}


def test_no_pair_is_lost_at_any_length(spark):
    chance = random.Random(7)
    people = []
    for length in [1, 2, 6, 7, 8, 13, 14, 15, 20, 21, 27, 34, 40, 58, 60, 61, 66, 90]:
        base = "".join(chance.choice("abéж字") for _ in range(length))
        for _ in range(14):
            name = list(base)
            for _ in range(chance.randint(0, 3 * length // 20 + 1)):
                at = chance.randrange(len(name) + 1)
                name[at:at + chance.randint(0, 1)] = chance.choice(["", "a", "ж"])
            people.append((f"p{len(people):03}", "".join(name), chance.choice([None, None, 1960, 1970])))
    credits = [(f"s{chance.randint(1, 2)}", person) for person, _, _ in people for _ in range(2)]
    wanted = all_pairs(credits, people)
    assert len({edits for _, _, edits, _ in wanted}) > 8
    assert found_pairs(spark, credits, people) == wanted


def test_nobody(spark):
    assert found_pairs(spark, [("s1", "a")], [("b", "Made Up", None)]) == set()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_whole_catalogue(spark, data_dir, size):
    dumps = load_dumps(spark, os.path.join(data_dir, size))
    s = derive_stages(dumps)
    credits = s.directors.union(s.writers).join(s.episodes, "episode_id").select("series_id", "person_id").distinct().collect()
    people = dumps.name_basics.select("nconst", "primaryName", "birthYear").collect()
    found = {tuple(r) for r in probable_same_person(s.directors, s.writers, s.episodes, dumps.name_basics).collect()}
    assert found == all_pairs([tuple(r) for r in credits], [tuple(r) for r in people])


def test_small_and_crowded_series_find_the_same_pairs(spark):
    """Both ways of comparing, on names made up for the test."""
    draw = random.Random(4)
    names = ["".join(draw.choices("ab", k=draw.randint(3, 30))) for _ in range(150)]
    known = spark.createDataFrame([("tt1", f"nm{i}", name, draw.choice([None, 1950, 1960]), len(name)) for i, name in enumerate(names)],
                                  "series_id string, person_id string, name string, born long, length long")
    small, crowded = ({(frozenset((row.person_id, row.other_id)), row.edits) for row in find(known).collect()}
                      for find in (same_person._in_small_series, same_person._in_crowded_series))
    assert small and small == crowded
