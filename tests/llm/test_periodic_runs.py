"""Runs against their definition, tried at every place and period."""

import random
import time

import pytest

from logweave.llm.periodic_runs import collapse_runs, find_runs, report_runs, split_words


def runs_by_definition(words):
    found = {}
    for period in range(len(words) // 3, 0, -1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found[start, end - start] = period  # a smaller period of the same stretch comes later
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_their_definition():
    rng, seen = random.Random(21), 0
    for trial in range(3000):
        words = rng.choices("ab" if trial % 3 else "abcde", k=rng.randint(0, 30))
        for _ in range(rng.randint(1, 4)):
            phrase = rng.choices("abc", k=rng.randint(1, 14))
            words += (phrase * 12)[: rng.randint(5, 70)] + rng.choices("abcd", k=rng.randint(0, 3))
        expected = runs_by_definition(words)
        seen += len(expected)
        assert find_runs(words) == expected
    assert seen > 3000


@pytest.mark.parametrize("phrase", ["a", "a b a c", " ".join(map(str, range(1000)))])
def test_long_texts_take_linear_time(phrase):
    words = phrase.split() * (400_000 // len(phrase.split()))
    began = time.process_time()
    assert find_runs(words) == [(0, len(words), len(phrase.split()))]
    assert time.process_time() - began < 20


def test_repeats_go_and_odd_rows_stay(docs, spark):
    refrain = "la la land " * 9  # made up for the test
    rows = [(1, f"one  two\n{refrain}end"), (2, None), (3, ""), (None, " \t"), (5, "x\x1cy z " * 24), (5, "x\x1cy z " * 24)]
    found = sorted(collapse_runs(docs(rows)).collect(), key=str)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found if r["text"]) == [
        (1, "one two la la land end"), (5, "x\x1cy z"), (5, "x\x1cy z")
    ]
    assert {r["doc_id"]: r["text"] for r in found}[2] is None
    report = {r["doc_id"]: r for r in report_runs(docs(rows)).collect()}
    assert report[1][1:6] == (1, 2, 27, 3, 9000) and report[2][1:6] == (0, None, None, None, None)
    assert report[2]["runs_sha256"] == report[3]["collapsed_sha256"] == report[None]["collapsed_sha256"]
    clashing = spark.createDataFrame([(1, "a", 2, "b")], "doc_id bigint, text string, runs int, _top string")
    assert report_runs(clashing).count() == 1 and report_runs(docs([])).count() == 0
    assert split_words("a\v\fb\r\n") == ["a", "b"]
