"""The text operators on small made-up tables, against brute force, round trips and held-out labels."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from parcelkit.llm import (
    components, decontamination, fingerprints, language_id, lattice_model, lines, near_duplicates, private_data, quality, subwords, toxicity,
)
from parcelkit.llm.text import words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, listed string, doc string"
# Made-up texts with odd shapes: null, empty, one word, no spaces, repeated rows, wide characters.
ODD = [None, "", " ", "a", "x" * 3000, "日本語のテキスト" * 40, "tab\tand\nlines\n\n\nmore  spaces ", "▁ mark 😀 é", "same text here", "same text here"]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


def table(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), None, None if t is None else len(t), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    out = [prose(rng, rng.randint(5, 120), words) for _ in range(60)]
    near = out[3].split()
    near[2] = "changed"
    return [*ODD, *out, out[3], " ".join(near)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)] + [(5, 5)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: find(x) for x in linked}


def simple_simhash(text):
    w = words_of(text)
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(len(w) - 2, 1))]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = [simple_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("max_bits,segments", [(0, 2), (1, 2), (2, 2), (3, 2), (3, 4), (5, 3)])
def test_index_finds_every_fingerprint_within_the_radius(spark, max_bits, segments):
    rng = random.Random(max_bits)
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = list({b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(8)})
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = near_duplicates.links(spark.createDataFrame(rows, "id long, fingerprint long"), max_bits, segments).collect()
    assert {frozenset(r) for r in found} == {
        frozenset((a, b)) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= max_bits}


def test_the_expanded_index_is_not_sent_to_every_task(spark, capsys):
    prints = spark.range(50).select("id", F.xxhash64("id").alias("fingerprint"))
    near_duplicates.links(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_fingerprints_in_one_segment_are_linked_by_the_merge_join(spark):
    # Made up: all share the upper half, so that one segment's value holds every fingerprint.
    rows = [(i, (7 << 32) | i) for i in range(64)]
    found = near_duplicates.links(spark.createDataFrame(rows, "id long, fingerprint long")).collect()
    assert {(r.a, r.b) for r in found} == {(a, b) for a, b in combinations(range(64), 2) if (a ^ b).bit_count() <= 2}


@pytest.mark.parametrize("common", [2, 500])
def test_repeated_lines_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(lines, "COMMON", common)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    rows = [prose(rng, rng.randint(1, 14), words) for _ in range(120)]
    for _ in range(120):
        row = rng.choice(rows).split()
        row[rng.randrange(len(row))] = rng.choice(words)
        rows.append(" ".join(row))
    # Edited copies of one long line, and lines without spaces.
    long = prose(rng, 25, words).split()
    rows += [" ".join([*long[:k % 25], f"new{k}", *long[k % 25 + 1:]]) for k in range(60)] + ["長い行" * n for n in (5, 5, 20, 20, 21)]
    rng.shuffle(rows)
    texts = [None, "", *["\n".join(rows[i:i + 6]) for i in range(0, len(rows), 6)]]
    expected, seen = [], []
    for t in texts:
        kept = []
        for row in (t or "").split("\n"):
            w, s = words_of(row), set(words_of(row))
            compared = len(w) >= 5 or w and len(row) >= 40
            again = compared and any(5 * len(s & o) >= 4 * len(s | o) for o in seen)
            if compared:
                seen.append(s)
            if not again:
                kept.append(row)
        expected.append(None if t is None else "\n".join(kept))
    result = lines.remove_repeated_lines(table(spark, texts))
    assert [r.text for r in result.orderBy("doc_id").collect()] == expected
    assert expected != texts


def test_lines_that_meet_each_other_are_shuffled_once(spark):
    rows = [(i, 0, 5, 0, i % 2 == 0, [7, i + 100]) for i in range(20)]
    made = spark.createDataFrame(rows, "doc long, line int, n int, parity long, known boolean, prefix array<int>")
    entries = lines._entries(made, ~F.col("known")).select("doc", "line", "sizes", "parity", "word").hint("merge")
    pairs = lines._met(entries, entries)
    assert {(r["doc_a"], r["doc_b"]) for r in pairs.collect()} == {(a, b) for b in range(1, 20, 2) for a in range(b)}
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()



def test_benchmark_passages(spark):
    rng = random.Random(5)
    words = [f"t{i}" for i in range(3000)]
    items = [prose(rng, rng.randint(20, 50), words) for _ in range(12)]
    changed = items[1].split()
    changed[10] = "other"
    texts = [*ODD, *[prose(rng, 200, words) for _ in range(8)]]
    at = len(texts)
    texts += [prose(rng, 40, words) + " " + items[0].upper() + ". " + prose(rng, 30, words), " ".join(["before", *changed, "after"]),
              items[2], " ".join(items[3].split()[:12]) + " " + prose(rng, 60, words)]
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_passages(table(spark, texts), bench).collect()}
    n = len(changed) - 4
    assert found.keys() == ({(at, 0), (at + 1, 1), (at + 2, 2)} if (n - 5) / (n + 5) >= 0.8 else {(at, 0), (at + 2, 2)})
    assert found[at, 0] == found[at + 2, 2] == 1.0
    clean = decontamination.remove_contaminated(table(spark, texts), bench)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in found}


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs, ranges=7).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        t, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(t) // 2
        edited = t[:len(t) - half] + following[:half]
        assert rows[i].n_chars == len(t)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        if edited == t:
            assert rows[i].edited_fingerprint == rows[i].fingerprint and rows[i].near_edited == 1
    assert rows[8].fingerprint == rows[9].fingerprint and rows[8].near_next == 1
    long = [r for i, r in rows.items() if len((texts[i] or "").split()) > 60]
    assert 0.3 < np.mean([r.near_edited for r in long]) < 0.7
    assert np.mean([r.near_next for r in long]) < 0.1


def test_anchors_match_brute_force(spark):
    def pair_hash(a: str, b: str) -> int:
        value = 42
        for word in (a, b):
            value = xxhash.xxh64_intdigest(xxhash.xxh64_digest(word.encode(), 42)[::-1], value)
        return value - (1 << 64) if value >> 63 else value

    def brute(text: str) -> set:
        words = text.split()
        pairs = [pair_hash(a, b) for a, b in zip(words, words[1:])]
        windows = [pairs[i:i + 6] for i in range(len(pairs) - 5)]
        places = [i for i, w in enumerate(windows) if min(w) in (w[0], w[-1])]
        return {(*windows[i], j and j - i) for i, j in zip(places, [*places[1:], None])}

    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    passages = [prose(rng, 60, words) for _ in range(4)]
    texts = [" ".join(passages), " ".join(passages[::-1]), passages[0] + " new " + passages[1], " ".join(passages[:2]), " ".join(prose(rng, 300, words[:3]).split())]
    rows = [(a, b) for a in texts for b in texts]
    found = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", fingerprints.anchors(F.col("a")).alias("x"), fingerprints.anchors(F.col("b")).alias("y")).withColumn("near", fingerprints.likeness("x", "y"))
    for r in found.collect():
        x, y = brute(r.a), brute(r.b)
        assert len(set(r.x)) == len(x) > 10
        assert r.near == pytest.approx(2 * len(x & y) / (len(x) + len(y)))


def test_benchmark_search_matches_brute_force(spark):
    def shingles(text: str) -> list:
        words = text.split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    def similarity(a: list, b: list) -> float:
        x, y = Counter(a), Counter(b)
        return (x & y).total() / (x | y).total()

    rng = random.Random(11)
    words = [f"t{i}" for i in range(500)]
    # Items share a passage, so a shingle leads to several of them.
    shared = prose(rng, 12, words)
    items = [prose(rng, rng.randint(30, 90), words) + " " + shared for _ in range(10)]
    texts = []
    for item in items * 12:
        row = item.split()
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(row))
            row[at:at + 1] = rng.choice([[], [rng.choice(words)], [row[at], "new"]])
        texts.append(" ".join([prose(rng, rng.randint(1, 30), words), *row, prose(rng, rng.randint(1, 30), words)]))
    expected = {}
    for d, text in enumerate(texts):
        held = shingles(text)
        for i, item in enumerate(map(shingles, items)):
            # A passage starts where one of the item's shingles says that the item would.
            starts = {at - offset for at, x in enumerate(held) for offset, y in enumerate(item) if x == y}
            best = max([similarity(held[max(s, 0):s + len(item)], item) for s in starts], default=0)
            if best >= 0.8:
                expected[d, i] = pytest.approx(best)
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_passages(table(spark, texts), bench).collect()}
    assert len(expected) > 60 and found == expected


def test_encoding_gives_every_text_back(spark, docs, texts):
    for most_common in (10, 100_000):
        encoded = subwords.encode(docs, vocabulary(), most_common)
        decode = subwords.decoder(spark, vocabulary())
        got = {r.doc_id: r for r in encoded.withColumn("decoded", decode("piece_ids")).collect()}
        assert {i: r.decoded for i, r in got.items()} == {i: t or "" for i, t in enumerate(texts)}
        assert all(r.n_pieces == len(r.piece_ids) for r in got.values())


def test_encoding_moves_no_text_and_leaves_the_session_alone(spark):
    setting = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before = spark.conf.get(setting)
    spark.conf.unset(setting)
    default = spark.conf.get(setting)
    # Made-up words that each occur once, so that none of them is looked up.
    encoded = subwords.encode_and_decode(table(spark, [f"rare{i} word{i}x" for i in range(50)]), vocabulary())
    assert spark.conf.get(setting) == default
    assert not {"Exchange", "Generate", "Join"} & set(re.findall("Exchange|Generate|Join", encoded._jdf.queryExecution().executedPlan().toString()))
    assert {r.doc_id: r.decoded for r in encoded.collect()} == {i: f"rare{i} word{i}x" for i in range(50)}
    spark.conf.set(setting, before)


def test_segmentation_is_the_best_path(spark):
    rng = random.Random(2)
    costs = {p: rng.randint(1, 50) for p in ["a", "b", "c", "ab", "bc", "abc", "ca", "cab", "bb"]}
    pieces = spark.createDataFrame(list(costs.items()), "piece string, cost long")
    words = list({"".join(rng.choice("abcx") for _ in range(rng.randint(1, 9))) for _ in range(80)})
    rows = subwords.segment(spark.createDataFrame([(w,) for w in words], "word string"), pieces, 3, 200, ["word"]).collect()
    assert len(rows) == len(words)

    def best(w):
        least = [0]
        for j in range(1, len(w) + 1):
            least.append(min(least[i] + costs.get(w[i:j], 200 if j == i + 1 else math.inf) for i in range(max(0, j - 3), j)))
        return least[-1]

    for word, parts in rows:
        assert "".join(parts) == word
        assert sum(costs.get(p, 200) for p in parts) == best(word)


def test_lattice_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba"]
    log_p = np.log(np.full(len(pieces), 1 / len(pieces)))
    lattice = lattice_model.Lattice(pieces, log_p, byte_share=0.01)
    weight = {p: 0.99 / len(pieces) for p in pieces}

    def total(s):
        return 1.0 if not s else sum(w * total(s[len(p):]) for p, w in weight.items() if s.startswith(p))

    words = ["ab", "aab", "baba", "b", "abab"]
    assert np.exp(lattice.log_likelihood(words)) == pytest.approx([total("▁" + w) for w in words])
    assert lattice.expected_counts(["b"])[[0, 3]] == pytest.approx([1, 1])
    assert lattice.log_likelihood(["é"])[0] == pytest.approx(np.log(weight["▁"]) + 2 * np.log(0.01 / 256))


def test_language_model_scores(docs, texts):
    train = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(w for t in train for w in [*words_of(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for most_common in (5, 100_000):
        for r in lattice_model.score(docs, vocabulary(), most_common=most_common).collect():
            tokens = [*words_of(texts[r.doc_id]), None]
            assert (r.n_tokens, r.train_tokens, r.n_known) == (len(tokens), total, sum(counts[w] > 0 for w in tokens))
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens))
            assert -math.inf < r.score < 0


def test_the_lattice_scores_words_seen_in_training(spark):
    docs = table(spark, ["water water house"] * 300)
    pieces, own = lattice_model.read_vocabulary(vocabulary())
    n_train = sum(zlib.crc32(str(i).encode()) % 7 != 2 for i in range(300))
    counts = spark.createDataFrame([("water", 2 * n_train), ("house", n_train)], "word string, c long")
    log_p, n_pieces = lattice_model.fit_pieces(counts, pieces, own)
    assert np.exp(log_p).sum() == pytest.approx(1)
    assert (np.exp(log_p) >= 0.4999 * np.exp(own)).all()
    end = (n_train + 1) / (n_pieces + n_train + 2)
    water, house = lattice_model.Lattice(pieces, log_p, end_share=end).log_likelihood(["water", "house"])
    for r in lattice_model.score(docs, vocabulary()).collect():
        assert r.score == pytest.approx((2 * water + house + math.log(end)) / math.log(10))


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_pattern_spans_match_the_plain_patterns():
    rng = random.Random(11)
    # Made-up fragments that join into well-formed and broken addresses and numbers.
    parts = ["a.b", "@", "x-1", ".com", ".", " ", "+1", "(555) ", "4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "999", "-", "12", "_", "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        expected = []
        for k, pattern in enumerate(PLAIN.values()):
            for m in re.finditer(pattern, text):
                n = re.sub("[^0-9]", "", m[0])
                good = [True, k == 1 and all(int(p) < 256 for p in m[0].split(".")), 13 <= len(n) <= 19 and private_data.luhn(n), 9 <= len(n) <= 15][k]
                if good:
                    expected.append((k, *m.span()))
        assert private_data.pattern_spans(text) == expected


def test_tokens_are_the_words_with_digits_or_at_signs():
    rng = random.Random(12)
    # Made-up fragments of words, with all kinds of space between them.
    parts = ["a", "é", "7", "@", "(", ".", ", ", " ", "\n", "\u3000", "\x1c", "-"]
    for text in ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]:
        words = [w.strip(private_data.EDGE) for w in text.split() if re.search("[0-9@]", w)]
        assert [text[start:end] for start, end, _ in private_data.tokens(text, [])] == words
    # A long text without spaces is read once, not again from each of its letters.
    assert private_data.tokens("é" * 3_000_000 + " room 5", []) == [(3_000_006, 3_000_007, -1)]


def test_texts_to_learn_from_are_searched_for_digits_once(spark):
    rows = [(1, "room 5"), (1, "no number"), (1, None), (2, "none here"), (3, "a@b"), (3, "a@b"), (None, "7"), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = private_data.texts_to_learn_from(docs, 10)
    assert Counter(r.text for r in texts.collect() if private_data.tokens(r.text, [])) == {"room 5": 1, "a@b": 2}
    assert texts._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    with_gaps, without = private_data.fit(docs), private_data.fit(docs.filter("doc_id in (1, 3) and text rlike '[0-9@]'"))
    assert (with_gaps["weights"] == without["weights"]).all() and (with_gaps["bias"] == without["bias"]).all()


def test_belief_propagation_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    unary, edges, same = rng.normal(size=(4, 3)), np.array([[0, 1], [1, 2], [1, 3]]), np.array([1.0, 0.5, 2.0])
    joint = np.zeros((3,) * 4)
    for labels in np.ndindex(*joint.shape):
        joint[labels] = np.exp(sum(unary[i, k] for i, k in enumerate(labels)) + sum(s for (a, b), s in zip(edges, same) if labels[a] == labels[b]))
    joint /= joint.sum()
    expected = [joint.sum(axis=tuple(j for j in range(4) if j != i)) for i in range(4)]
    assert private_data.propagate(unary, edges, same, tolerance=1e-12, sweeps=500) == pytest.approx(np.array(expected), abs=1e-6)


def test_repeated_numbers_share_their_label(spark):
    # Made-up contact lines: the second mention lacks the plus sign that the pattern needs.
    rows = [f"call +1 (555) 012-{i:04d} now, or later 1555012{i:04d} again; room {i}" for i in range(1000, 1200)]
    docs = table(spark, rows)
    found = private_data.find_private_data(docs, private_data.fit(docs)).collect()
    for r in found:
        marked = [rows[r.doc_id][int(s):int(e)] for _, s, e in (x.split(":") for x in r.spans.split(","))]
        assert r.n_phone == 1 and marked == [f"+1 (555) 012-{r.doc_id + 1000}", f"1555012{r.doc_id + 1000}"]


@pytest.mark.parametrize("repeats", [2, 3, 10])
@pytest.mark.parametrize("match_first", [True, False])
def test_every_repeat_of_a_number_is_found(spark, repeats, match_first):
    # Made-up contact lines: only one mention has the plus sign that the pattern needs.
    rows = []
    for i in range(1000, 1100):
        mentions = [f"call +1 (555) 012-{i} now", *[f"or later 1555012{i} again; room {i + n}" for n in range(repeats)]]
        rows.append(", ".join(mentions if match_first else mentions[::-1]))
    docs = table(spark, rows)
    for r in private_data.find_private_data(docs, private_data.fit(docs)).collect():
        marked = Counter(rows[r.doc_id][int(s):int(e)] for _, s, e in (x.split(":") for x in r.spans.split(",")))
        assert marked == {f"+1 (555) 012-{r.doc_id + 1000}": 1, f"1555012{r.doc_id + 1000}": repeats}


def test_quality_toxicity_and_language_on_held_out_rows(spark):
    rng = random.Random(4)
    en, fr = "the of and to that with from this water house people".split(), "le la les des une avec pour dans maison gens eau".split()
    texts, langs, labels = [], {}, []
    for i in range(600):
        good, toxic = i % 3 > 0, i % 5 == 0
        words = prose(rng, rng.randint(20, 80), en if i % 2 else fr).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["idiot", "moron", "scum"])
        texts.append(" ".join(words).capitalize() + "." if good else "### ".join(words))
        langs[i] = "en" if i % 2 else "fr"
        labels.append((i, int(good), int(toxic)))
    docs = table(spark, [*texts, *ODD], langs)
    labels = spark.createDataFrame([*labels, (601, None, None)], "doc_id long, quality int, toxic int")
    truth = {r.doc_id: r for r in labels.collect()}
    for rows, name, folds, fold in (
        (quality.score(docs, quality.fit(docs, labels)).collect(), "quality", 5, 0),
        (toxicity.score(docs, toxicity.fit(docs, labels)).collect(), "toxic", 4, 2),
    ):
        assert len(rows) == 610 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
        held = [r for r in rows if r.held_out and r.doc_id < 600]
        assert {r.doc_id for r in held} == {i for i in range(600) if zlib.crc32(str(i).encode()) % folds == fold}
        assert np.mean([r.predicted == truth[r.doc_id][name] for r in held]) > 0.97
    rows = {r.doc_id: r for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert np.mean([r.lang_pred == langs[i] for i, r in rows.items() if r.held_out and i < 600]) > 0.97
    assert {rows[600 + i].lang_pred for i in (0, 1, 2)} == {"und"}


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates.near_duplicates(none), lines.remove_repeated_lines(none), decontamination.benchmark_passages(none, bench),
        fingerprints.fingerprint_documents(none), subwords.encode_and_decode(none, vocabulary()), lattice_model.score(none, vocabulary()),
        private_data.find_private_data(none, private_data.fit(none)), quality.score(none, quality.fit(none, labels)),
        toxicity.score(none, toxicity.fit(none, labels)), language_id.identify(none, language_id.fit(none)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_odd_numbers_are_no_error(spark):
    """An address part of thousands of zeros, and number signs that are no letters."""
    assert private_data.pattern_spans("0" * 5000 + "1.2.3.4 and 1.2.3.256") == [(1, 0, 5007)]
    docs = table(spark, ["½ ² Ⅷ 12", "some words here", "ein paar worte"], {1: "en", 2: "de"})
    model = language_id.fit(docs, folds=10**9, fold=1)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert found[0] == "und" and found[1] != "und"
