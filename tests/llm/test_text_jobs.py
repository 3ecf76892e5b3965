"""The text operators against plain Python, on the test tables and on odd rows."""

import os
import random
import textwrap
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from episodic.llm import (contamination, host_reputation, jobs, language, licences, line_quality, mixing, near_duplicates,
                          personal_data, repeated_passages, token_lengths)
from episodic.llm.common import stored
from episodic.llm.tagger import Tagger
from tests.conftest import data_dir, scratch, spark
from tests.fixtures import plan_of
from tests.llm import plain

__all__ = ["data_dir", "scratch", "spark"]

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, id string, copies string"
PROSE = " ".join(f"word{n % 97}x{n}" for n in range(400))

# Made-up rows: a NULL and an empty text, blanks, a copy, a near copy, a long text, NULL sources and a NULL id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, PROSE), (5, PROSE), (6, PROSE.replace("word5x5 ", "other ")),
       (7, "Released under the MIT License. mit license"), (8, PROSE * 40), (9, "a b c"), (10, "A b C"), (None, "a b c d")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(doc, text, None if doc == 9 else "en", None if doc in (4, 9) else "s", None, "x", "y", "z")
                                  for doc, text in ODD], COLUMNS)


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


def by_id(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select(df.columns[0], *columns).collect()}


def both(docs, odd):
    return docs.select("doc_id", "source", "text"), odd.where("doc_id IS NOT NULL").select("doc_id", "source", "text")


def test_url_rules(spark, data_dir):
    odd_urls = [None, "", "no host", "http://", "http://EXAMPLE.org", "http://a.example.org/es/1", "ftp://x.com/fr/?://y.org/",
                "http://notexample.org/es/", "http://x.com?/de/"]
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pages.parquet")).select("page_id", "url", "html")
    pages = pages.union(spark.createDataFrame([(-n - 1, url, None) for n, url in enumerate(odd_urls)],
                                              "page_id long, url string, html string"))
    outcomes = host_reputation.page_outcomes(host_reputation.with_host_and_path(pages))
    judged = host_reputation.judge_urls(pages, outcomes, jobs.URL_RULES)
    found = by_id(judged, "host", "path", "rule", "verdict")
    for row in pages.collect():
        host, path, rule, verdict = plain.url_verdict(row["url"], jobs.URL_RULES)
        assert found[row["page_id"]][:3] == (host, path, rule)
        assert verdict in (None, found[row["page_id"]][3])


def test_reputation_shrinks_hosts_towards_their_domain(spark):
    rows = [("good.a.org", 0)] * 500 + [("bad.b.org", 1)] * 90 + [("bad.b.org", 0)] * 10 + [("new.b.org", 0), ("new.a.org", 0)]
    found = by_id(host_reputation.host_posteriors(spark.createDataFrame(rows, "host string, bad long")), "bad_rate", "bad_rate_floor")
    assert found["bad.b.org"][1] > 0.5 and found["good.a.org"][0] < 0.05
    assert found["new.b.org"][0] > found["new.a.org"][0]


def test_licence_phrases_and_notices(docs, odd):
    for table in both(docs, odd):
        found = by_id(licences.scan_licences(table), "n_words", "n_base", "first_word", "last_word", "base_labels")
        assert found == {row.doc_id: plain.phrases(row.text, licences.PHRASES) for row in table.collect()}
        blocks = {(row.doc_id, row.notice) for row in licences.notice_blocks(table).collect()}
        assert blocks == {(row.doc_id, number) for row in table.collect() for words in [plain.plain_words(row.text)]
                          for number, (notice, _) in enumerate(licences.NOTICES) if plain.has_notice(words, notice, licences.NAMES)}


def test_wrapped_notices_are_found(spark):
    """Made-up files that open with a real notice, wrapped as in source code."""
    notices = {"bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
               "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated",
               "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."}
    rows = [(f"{label} {width}", f"{PROSE[:500]}\n * " + "\n * ".join(textwrap.wrap(notice, width)) + f"\n{PROSE[:500]}")
            for label, notice in notices.items() for width in range(30, 81, 5)]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string")), "labels")
    assert found == {name: (name.split()[0],) for name, _ in rows}


def test_a_notice_needs_its_name_and_its_words_together(spark):
    """Made-up texts: other licences in similar wording, and a notice's words far apart on one line."""
    notice = "Redistribution and use in source and binary forms with or without modification are permitted"
    rows = [(1, "subject to the terms of the GNU General Public License"), (2, "Licensed under the Eclipse Public License, Version 2.0"),
            (3, f" {PROSE[:200]} ".join(notice.split())), (4, "subject to the terms of the Mozilla Public License")]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")), "labels")
    assert found == {1: ("gpl",), 2: ("",), 3: ("",), 4: ("mpl",)}


def test_near_duplicates(docs, odd):
    for table in both(docs, odd):
        found = by_id(near_duplicates.near_duplicates(table), "n_shingles", "component_id", "kept")
        assert found == plain.near_duplicates([(row.doc_id, row.text) for row in table.collect()])


def test_links_that_miss_the_pivot_are_found(spark):
    """Made-up chain: each text changes 12 words in a row of the one before, so far ends are no near-duplicates."""
    words, rows = [f"w{n}" for n in range(200)], []
    for doc in range(12):
        words[doc * 14:doc * 14 + 12] = [f"v{doc}x{n}" for n in range(12)]
        rows.append((doc, " ".join(words)))
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")),
                  "n_shingles", "component_id", "kept")
    assert found == plain.near_duplicates(rows) and {component for _, component, _ in found.values()} == {0}


def test_quality_counts(docs, odd):
    for table in both(docs, odd):
        found = by_id(line_quality.judge_quality(table), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                      "n_repeat_words", "base_failed")
        assert found == {row.doc_id: plain.quality(row.text) for row in table.collect()}


def test_frequent_lines_are_taken_out(spark):
    rows = [(n, "s", f"Menu | Home\n{PROSE} {n}") for n in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    frequent = line_quality.frequent_lines(docs, max_docs=20)
    cleaned = by_id(line_quality.without_frequent_lines(docs, frequent), "text")
    # Lines differ only in their number, which doesn't count.
    assert set(cleaned.values()) == {("",)}


def test_a_line_is_as_frequent_in_a_large_source(spark):
    rows = [(n, "large", f"Menu Home\nx{chr(65 + n % 26)}{chr(65 + n // 26 % 26)}{chr(65 + n // 676)}" if n < 21 else f"own {n}x{chr(65 + n % 26)}{chr(65 + n // 26 % 26)}{chr(65 + n // 676)}")
            for n in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert {row.doc_id for row in line_quality.frequent_lines(docs).collect()} == set(range(21))


def test_personal_data_patterns_and_masks(spark, docs, odd):
    texts = ["a@b.c@d.e x@@y.z", "1.2.3.4.5 999.1.1.1 0001.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999, +12", "@", "a.b@c"]
    made = spark.createDataFrame([(n, None, text) for n, text in enumerate(texts)], "doc_id long, source string, text string")
    for table in (*both(docs, odd), made):
        found = personal_data.find_personal_data(table, Tagger(5))
        base = {row.doc_id: row.base for row in found.collect()}
        for row in table.collect():
            spans = ",".join(f"{k}:{a}:{b}" for k, a, b in personal_data.pattern_spans(row.text or ""))
            assert base[row.doc_id] == spans
            assert plain.hashlib.sha256(spans.encode()).hexdigest() == plain.personal_data(row.text)[4]
    masked = by_id(personal_data.mask_personal_data(made, None), "text")
    assert masked[2] == ("[CARD]",) and masked[3] == ("[PHONE], +12",)


def test_tagger_learns_numbers_without_a_plus(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    tagger = personal_data.fit_tagger(docs)
    found = personal_data.all_spans(["call the (415) 555-0132 now", "in 2024 we sold 12 of them"], tagger)
    assert [kind for kind, _, _ in found[0][1]] == ["phone"] and found[1][1] == []


def test_languages_of_held_out_documents(spark, data_dir, odd):
    folder = os.path.join(data_dir, "sf0.01")
    truth = by_id(spark.read.parquet(f"{folder}/documents.parquet"), "lang")
    held_out = [row for row in jobs.document_languages(spark, folder).collect() if row.held_out]
    right = sum(truth[row.doc_id] == (row.lang_pred,) for row in held_out)
    assert right >= 0.98 * len(held_out) > 100
    found = by_id(language.identify_languages(odd, language.fit_languages(odd)), "lang_pred", "score")
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == "en"


def test_benchmark_items_in_documents(spark, data_dir, odd):
    item = " ".join(PROSE.split()[100:140])
    edited = item.replace("word6x103 ", "")
    docs = spark.createDataFrame([(1, f"Start here. {item.upper()}! {PROSE[-200:]}"), (2, PROSE[:300]), (3, f"x {edited} y"), (4, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = by_id(contamination.find_contamination(docs, benchmark), "item_id", "start_word", "similarity")
    assert found[1] == (7, 2, 1.0) and set(found) == {1, 3}


def test_texts_without_an_item_stay_out_of_the_shuffle(spark, monkeypatch):
    plans = {}

    def recorded(df, label):
        plans[label] = plan_of(df)
        return stored(df, label)

    monkeypatch.setattr(contamination, "stored", recorded)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many texts to compare
    try:
        docs = spark.createDataFrame([(1, PROSE), (2, "no item here")], "doc_id long, text string")
        contamination.find_contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plans["contamination-texts"] and "BroadcastHashJoin" in plans["contamination-texts"]


def test_a_few_dropped_texts_move_no_others(spark):
    docs = spark.range(2_000_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    kept = corpus_pipeline.without(docs, lambda rows: rows.where("text IN ('5', '7')").distinct())
    assert "Exchange hashpartitioning" not in plan_of(kept)
    assert kept.count() == 1_999_998


def test_shared_passages(spark):
    passage = " ".join(PROSE.split()[50:150])
    other = " ".join(f"own{n}" for n in range(200))
    docs = spark.createDataFrame([(1, f"{other} {passage} end"), (2, f"An insertion. {passage}"), (3, other[:60]), (4, None), (5, "")],
                                 "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    assert {row.doc_id for row in found} == {1, 2}
    for row in found:
        text = {1: f"{other} {passage} end", 2: f"An insertion. {passage}"}[row.doc_id]
        assert text[row.start_byte:row.end_byte] in passage + " end" and row.first == (row.doc_id == 1)


def test_one_copy_of_every_shared_passage_stays(spark):
    """Made-up texts over few words, so that short pieces recur everywhere, with passages of 50 to 60 words in three of them."""
    rng = random.Random(5)
    made = lambda size: [rng.choice(["to", "of", "wh", "n", "and", "stone", "river", "lantern", "meadow", "harbour"]) for _ in range(size)]
    texts, planted = [made(60) for _ in range(300)], [made(rng.randint(50, 60)) for _ in range(150)]
    for number, passage in enumerate(planted):
        # Every second passage adjoins the one before it.
        for doc in {(number // 2 * 7 + 40 * k + number % 2 * k) % 300 for k in range(3)}:
            texts[doc] += passage + (made(5) if number % 2 else [])
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], "doc_id long, text string")
    left = {n: " ".join(words) for n, words in enumerate(texts)}
    for row in sorted(repeated_passages.repeated_passages(docs).where("NOT first").collect(), key=lambda r: -r.start_byte):
        left[row.doc_id] = left[row.doc_id][:row.start_byte] + "|" + left[row.doc_id][row.end_byte:]
    assert {sum(text.count(" ".join(passage)) for text in left.values()) for passage in planted} == {1}


def test_shared_passages_are_found_up_to_their_ends(spark):
    """Made-up passages of 50 to 60 words, each in two documents with other words around it."""
    rng = random.Random(6)
    made = lambda size: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10 ** rng.randint(1, 9))}" for _ in range(size))
    passages = [made(rng.randint(50, 60)) for _ in range(1000)]
    texts = {2 * n + k: f"{made(30)} {passage} {made(30)}" for n, passage in enumerate(passages) for k in (0, 1)}
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    assert all(passages[row.doc_id // 2] in texts[row.doc_id][row.start_byte:row.end_byte] for row in found)


def test_text_that_repeats_itself_is_no_shared_passage(spark):
    """Made-up junk: texts that say one word over and over, which another text says a few times."""
    rows = [row for n in range(60) for row in ((2 * n, f"tis{n} " * 300), (2 * n + 1, f"own{n} " + f"tis{n} " * 9 + f"end{n}"))]
    assert repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).isEmpty()


def test_token_lengths_answer_every_limit(docs, odd):
    for table in both(docs, odd):
        lengths = token_lengths.encoded_lengths(table)
        each = [row.n_tokens for row in lengths.collect()]
        for row in token_lengths.length_histogram(lengths).collect():
            limit = row.context_limit
            assert row.docs_within == sum(n <= limit for n in each)
            assert row.tokens_truncated == sum(min(n, limit) for n in each) and row.total_tokens == sum(each)


def test_mix_comes_near_its_targets(spark, data_dir, odd):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    for table in both(docs, odd):
        rows = mixing.mix_documents(table).collect()
        sizes, taken = defaultdict(int), defaultdict(int)
        for row in rows:
            sizes[row.source] += row.size
            taken[row.source] += row.taken
            assert row.taken == row.copies * row.size <= 3 * row.size
        targets = plain.mix_targets(sizes)
        for source, target in targets.items():
            largest = max(row.size for row in rows if row.source == source)
            assert abs(taken[source] - target) <= largest
        assert sorted(rows, key=str) == sorted(mixing.mix_documents(table.repartition(3)).collect(), key=str)


def test_the_mix_keeps_rows_apart_that_share_an_id(spark):
    rows = [(None, "a", "one two three"), (None, "b", "four five"), (1, "a", "six"), (1, "b", "seven eight"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'x' AS copies", "1 AS size")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    expected = [(row.doc_id, row.source, row.copies) for row in mixing.mix_documents(docs).where("copies > 0").collect()]
    assert sorted(map(str, expected)) == sorted(str((row.doc_id, row.source, row.copies)) for row in mixed.collect())
    assert mixed.columns == ["doc_id", "source", "text", "size", "copies"] and None in {row[0] for row in expected}


def test_odd_and_empty_tables_pass_every_stage(spark, data_dir, odd):
    folder = os.path.join(data_dir, "sf0.001")
    for table in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, table, folder)
            assert name == "mix" or found.columns == table.columns
            found.collect()
    for operator in (licences.scan_licences, repeated_passages.repeated_passages, line_quality.judge_quality):
        operator(odd).collect()
        assert operator(odd.limit(0)).isEmpty()
