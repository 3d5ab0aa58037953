"""Document measures against a plain version, and verdicts on made-up hosts."""

import random
from collections import Counter

import pytest

from parcelkit.llm import host_rules

SCHEMA = "doc_id long, text string, source string, host string, n long"


def plain_measure(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\v\f\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\v\f\r"):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated)


def test_measures_match_a_plain_version():
    rng = random.Random(4)
    texts = [None, "", " \n ", "x" * 100_000, "é 日本 語 😀 # | <b>", "a\r\na\r\na", "same " * 30]
    texts += ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "\t", "%"]) for _ in range(rng.randint(0, 400))) for _ in range(300)]
    assert [host_rules.measure(t) for t in texts] == [plain_measure(t) for t in texts]


def test_a_bad_host_loses_its_good_documents_and_a_small_one_does_not(spark):
    rng = random.Random(5)

    def good():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))

    def noisy():
        return good().replace("a", "#").replace("b", "%")

    rows = [(i, good() if i // 20 % 5 else noisy(), f"good{i % 20}") for i in range(400)]
    rows += [(1000 + i, noisy() if i % 10 else good(), "bad") for i in range(40)]
    # One document says little about its host; a missing host says nothing.
    rows += [(2000, noisy(), "small"), (2001, good(), None), (2002, None, None), (2001, good(), None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    result = host_rules.apply_rules(docs).collect()
    assert len(result) == len(rows)
    kept = {r.doc_id: r.kept for r in result}
    assert all(kept[i] for i in range(400)) and not any(kept[1000 + i] for i in range(40))
    assert kept[2000] and kept[2001] and not kept[2002]
    assert all(r.kept == (not r.base_failed and not r.host_failed) for r in result)


def test_rates_shrink_towards_the_mean(spark):
    hosts = spark.createDataFrame([("a", 1000, 900), ("b", 1000, 100), ("c", 1, 1), ("d", 0 + 500, 250)], "host string, n long, bad long")
    rate = {r.host: r.rate for r in hosts.select("host", host_rules.failure_rates(hosts, ["bad"])["bad"].alias("rate")).collect()}
    assert rate["a"] == pytest.approx(0.9, abs=0.01) and rate["b"] == pytest.approx(0.1, abs=0.01)
    assert 0.5 < rate["c"] < 0.9
    alike = spark.createDataFrame([("a", 100, 10), ("b", 10, 1)], "host string, n long, bad long")
    assert [r[0] for r in alike.select(host_rules.failure_rates(alike, ["bad"])["bad"]).collect()] == pytest.approx([0.1, 0.1])


def test_an_empty_table(spark):
    result = host_rules.apply_rules(spark.createDataFrame([], SCHEMA))
    assert result.count() == 0 and "kept" in result.columns
