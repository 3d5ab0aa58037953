"""Aligned tokens against a plain comparison of all byte ranges, and the hash function against a dictionary."""

import json
import os
import random
from collections import Counter

import numpy as np
import pytest

from parcelkit.llm import token_alignment as T
from parcelkit.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, files):
    """Token counts, groups and links of each text from the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    letters = T.byte_letters()
    out, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode())
             for i in b_side.encode(text or "")]
        if not text or b"".join(x[1] for x in a) != whole or b"".join(x[1] for x in b) != whole:
            a = b = []
        spans = []
        for side in (a, b):
            end, row = 0, []
            for i, content in side:
                row.append((i, end, end + len(content)))
                end += len(content)
            spans.append(row)
        links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        cuts = sorted({x[2] for x in spans[0]} & {y[2] for y in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in spans) for low, high in zip([0, *cuts], cuts))
        out.append((len(a), len(b), len(cuts), links, groups))
    best = {b: max(n for (_, y), n in counts.items() if y == b) for b in {b for _, b in counts}}
    return [(n_a, n_b, cuts, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for n_a, n_b, cuts, links, groups in out]


@pytest.mark.parametrize("in_memory", [T.PAIRS_IN_MEMORY, 0])
def test_alignment_matches_all_byte_ranges(spark, files, in_memory):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts = [None, "", " ", "a", "日本語のテキスト 😀 é", "▁ a mark", "<|endoftext|> <s> <0x41> </s>", "tab\tand\n\n  more\r\n", "x" * 700, "same words", "same words"]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair string, n long").repartition(5)
    rows = T.align_tokenizers(docs, *files, in_memory=in_memory).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain_alignment(texts, files)
    assert rows[5].n_a == 0 and rows[6].n_a > 0


def test_long_and_missing_texts(spark, files):
    texts = ["a" * 1_000_000, "a b " * 250_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert all(r.n_a > 0 and r.n_links >= r.n_groups for r in T.align_tokenizers(docs, *files).collect())
    assert T.align_tokenizers(docs.limit(0), *files).count() == 0
    assert T.align_tokenizers(docs.withColumn("text", docs["text"].substr(0, 0)), *files).agg({"n_links": "sum"}).first()[0] == 0


def test_tokenizers_read_their_files(files):
    tokenizers = T.Tokenizers(*files)
    with open(files[0], encoding="utf-8") as file:
        assert len(tokenizers.ranks) == len(json.load(file)["model"]["vocab"])
    assert len(T.byte_letters()) == 256


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 200_000])
def test_perfect_hash_gives_every_key_its_own_place(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, 1 << 40, n))
    places = PerfectHash(keys)
    assert sorted(places(keys).tolist()) == list(range(len(keys)))
    others = places(rng.integers(1 << 41, 1 << 42, 100))
    assert ((others >= -1) & (others < max(len(keys), 1))).all()
