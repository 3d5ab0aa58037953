"""Runs against a search over all periods."""

import random

import numpy as np
import pytest

from parcelkit.llm import periodic_runs as P


def all_runs(items, least):
    """Every stretch that agrees with itself at some distance, with its smallest period."""
    found = {}
    for p in range(1, len(items) // 2 + 1):
        i = 0
        while i < len(items) - p:
            j = i
            while j < len(items) - p and items[j] == items[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p), p)
            i = max(j, i + 1)
    return sorted((i, j - i, p) for (i, j), p in found.items())


@pytest.mark.parametrize("least", [2, 5, 12, 30])
def test_runs_match_a_search_over_all_periods(least):
    rng = random.Random(least)
    for _ in range(400):
        items = [rng.randint(0, rng.choice([1, 1, 2, 4])) for _ in range(rng.randint(0, 90))]
        if rng.random() < 0.5 and len(items) > 4:
            start = rng.randrange(len(items))
            period = rng.randint(1, max(1, (len(items) - start) // 2))
            for i in range(start + period, len(items)):
                items[i] = items[i - period]
        finder, fed = P.RunFinder(least), 0
        while fed < len(items):
            piece = rng.choice([1, 3, 10, 200])
            finder.append(np.array(items[fed:fed + piece], np.int64))
            fed += piece
        assert finder.runs() == all_runs(items, least)


def test_long_texts():
    assert P.find_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    passage = [b"%d" % i for i in range(70_000)]
    assert P.find_runs([b"x", *passage, *passage, *passage[:5], b"x"]) == [(1, 140_005, 70_000)]
    assert P.find_runs(passage) == []


def test_texts_are_searched_together_but_share_no_run(monkeypatch):
    rng = random.Random(5)
    texts = [[b"%d" % rng.randint(0, rng.choice([1, 2, 4])) for _ in range(rng.choice([0, 1, 11, 12, 40, 90]))] for _ in range(200)]
    texts += [[b"a", b"b"] * 5] * 4 + [[b"a", b"b"] * 6] * 2 + [[]]
    searches, find_runs = [], P.find_runs
    monkeypatch.setattr(P, "find_runs", lambda *given: searches.append(1) or find_runs(*given))
    assert [list(map(tuple, runs.tolist())) for runs in P.runs_of_texts(texts)] == [all_runs(words, P.LEAST_LENGTH) for words in texts]
    assert len(searches) == 1
    assert P.runs_of_texts([]) == [] and [len(runs) for runs in P.runs_of_texts([[], []])] == [0, 0]


def test_documents(spark):
    texts = ["a b c " * 10 + "d", None, "", "one  two\tthree\n", "a b c " * 10 + "d", "A a " * 6, "x" * 1_000_000]
    docs = spark.createDataFrame([(i % 5, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start long")
    rows = P.periodic_runs(docs).collect()
    assert sorted((r.doc_id, len(r.runs), r.collapsed[:20]) for r in rows) == sorted(
        [(0, 1, "a b c d"), (1, 0, ""), (2, 0, ""), (3, 0, "one two three"), (4, 1, "a b c d"), (0, 1, "A a"), (1, 0, "x" * 20)])
    first = P.run_summary(P.periodic_runs(docs)).filter("doc_id = 4").first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 0, 30, 3, 10_000)
    empty = P.run_summary(P.periodic_runs(docs.limit(0)))
    assert empty.count() == 0
