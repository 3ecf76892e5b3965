import random

from episodic.llm import licences
from tests.conftest import spark
from tests.llm import plain

__all__ = ["spark"]


def test_every_altered_notice_is_judged_as_by_comparing_all_blocks(spark):
    """Made-up texts: notices with words lost, added, swapped or repeated, among words of other notices."""
    pick = random.Random(5)
    vocabulary = sorted({word for notice, _ in licences.NOTICES for word in notice.split()})
    rows = [(-1, None), (-2, ""), (-3, "mit"), (-4, "license " * 3000)]
    for number in range(400):
        words = pick.choice(licences.NOTICES)[0].split()
        for _ in range(pick.randrange(5)):
            at = pick.randrange(len(words))
            words[at:at + 1] = pick.choice([[], [words[at], "extra"], [pick.choice(vocabulary)], [words[at]] * 2]) or []
            words = words or ["none"]
        if number % 4 == 0:
            pick.shuffle(words)
        before, after = (pick.choices(vocabulary + ["other"] * 60, k=pick.randrange(30)) for _ in range(2))
        rows.append((number, " ".join(before + words + after)))
    found = licences.notice_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    wanted = {(doc, notice) for doc, text in rows for words in [plain.plain_words(text)]
              for notice, (wording, _) in enumerate(licences.NOTICES) if plain.has_notice(words, wording, licences.NAMES)}
    assert {(row.doc_id, row.notice) for row in found.collect()} == wanted
    assert len(wanted) > 100
