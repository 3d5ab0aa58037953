"""A language model that sums over every way to cut words into known pieces.

The pieces of an existing vocabulary are the edges of a lattice over each word;
a forward recursion in log space adds up all paths. That sum is the probability
of every word, whether the corpus holds it or not. A piece's weight is a mean of
the vocabulary's own score and of the piece's expected share in the corpus, in
proportions that don't depend on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.text import common_threshold, count_words, documents, held_out, words_of
from parcelkit.sources.storage import new_table_path, write_and_read

START = "▁"  # the mark that vocabularies put before a word
BASE = np.uint64(0x9E3779B97F4A7C15)
VOCABULARY_SHARE = 0.5  # of a piece's weight; the corpus gives the rest
ROUNDS = 1


def read_vocabulary(path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a SentencePiece model file and their log probabilities.

    Unigram models store log probabilities. Merge models store ranks as 0, -1,
    -2, ...; these become the weights of Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    score = np.array([model.get_score(i) for i in ids])
    if len(score) and (score == np.round(score)).all():
        score = -np.log(score.max() - score + 3.0)
    return [model.id_to_piece(i) for i in ids], score - np.logaddexp.reduce(score)


class Lattice:
    """Pieces with log probabilities, looked up by a polynomial hash of their characters.

    A character that is no piece itself is written as its UTF-8 bytes, which
    share the probability ``byte_share`` evenly. ``end_share`` is the probability
    that a text ends instead of going on with a piece.
    """

    def __init__(self, pieces: list[str], log_p: np.ndarray, byte_share: float = 1e-4, end_share: float = 0.0):
        keys = np.array([self._prefix(np.array([[ord(c) for c in p]], np.uint64))[0, -1] for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.order, self.log_p = keys[order], order, log_p[order] + np.log1p(-byte_share) + np.log1p(-end_share)
        self.longest = max(map(len, pieces))
        self.byte = np.log(byte_share / 256) + np.log1p(-end_share)

    @staticmethod
    def _prefix(points: np.ndarray) -> np.ndarray:
        """Hashes of every prefix, the empty one first."""
        out = np.zeros((points.shape[0], points.shape[1] + 1), np.uint64)
        for j in range(points.shape[1]):
            out[:, j + 1] = out[:, j] * BASE + points[:, j] + np.uint64(1)
        return out

    def _edges(self, points: np.ndarray, prefix: np.ndarray, power: np.ndarray, i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        """The piece from character i to j of every word (-1: none) and its log probability."""
        key = prefix[:, j] - prefix[:, i] * power[j - i]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        weight = np.where(known, self.log_p[at], -np.inf)
        if j == i + 1:
            c = points[:, i]
            size = 1 + (c > 0x7F).astype(int) + (c > 0x7FF) + (c > 0xFFFF)
            weight = np.where(known, weight, size * self.byte)
        return np.where(known, at, -1), weight

    def _forward(self, points: np.ndarray, edges: dict | None = None) -> np.ndarray:
        rows, n = points.shape
        prefix, power = self._prefix(points), np.cumprod(np.append(np.uint64(1), np.full(self.longest, BASE)))
        total = np.full((n + 1, rows), -np.inf)
        total[0] = 0.0
        for j in range(1, n + 1):
            for i in range(max(0, j - self.longest), j):
                piece, weight = self._edges(points, prefix, power, i, j)
                if edges is not None:
                    edges[i, j] = piece, weight
                total[j] = np.logaddexp(total[j], total[i] + weight)
        return total

    def _same_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of one length at a time, as numbers and rows of code points."""
        lengths = np.array([len(w) for w in words], int)
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            for part in np.array_split(at, len(at) * (n + 1) // 400_000 + 1):
                text = START.join(["", *[words[k] for k in part]]).encode("utf-32-le", "replace")
                yield part, np.frombuffer(text, np.uint32).reshape(len(part), n + 1).astype(np.uint64)

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        out = np.zeros(len(words))
        for part, points in self._same_length(words):
            out[part] = self._forward(points)[-1]
        return out

    def expected_counts(self, words: list[str], times: np.ndarray | None = None) -> np.ndarray:
        """How often each piece is expected to occur in these words, over all
        segmentations; ``times`` says how often each word occurs (default: once)."""
        found = np.zeros(len(self.keys))
        times = np.ones(len(words)) if times is None else times
        for part, points in self._same_length(words):
            edges: dict = {}
            forward, n = self._forward(points, edges), points.shape[1]
            backward = np.full_like(forward, -np.inf)
            backward[n] = 0.0
            for j in range(n, 0, -1):
                for i in range(max(0, j - self.longest), j):
                    piece, weight = edges.pop((i, j))
                    backward[i] = np.logaddexp(backward[i], weight + backward[j])
                    hit = piece >= 0
                    share = np.exp(forward[i, hit] + weight[hit] + backward[j, hit] - forward[n, hit])
                    found += np.bincount(piece[hit], share * times[part[hit]], len(found))
        back = np.empty(len(found))
        back[self.order] = found
        return back


def fit_pieces(counts: DataFrame, pieces: list[str], log_p: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Piece weights adjusted to the words of the corpus (columns ``word``, ``c``),
    and the expected number of pieces in it.

    Each round takes the expected counts of the pieces over all occurrences. The
    vocabulary's weights keep ``VOCABULARY_SHARE`` of the result at any size.
    """
    own, n_pieces = np.exp(log_p), 0.0
    for _ in range(rounds):
        lattice = Lattice(pieces, log_p)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(pieces))
            for batch in batches:
                total += lattice.expected_counts(batch["word"].tolist(), batch["c"].to_numpy(float))
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"piece": seen, "n": total[seen]})

        found = np.zeros(len(pieces))
        for piece, n in counts.filter("c > 0").select("word", "c").mapInPandas(expect, "piece int, n double").groupBy("piece").agg(F.sum("n")).collect():
            found[piece] = n
        n_pieces = float(found.sum())
        if n_pieces:
            log_p = np.log(VOCABULARY_SHARE * own + (1 - VOCABULARY_SHARE) * found / n_pieces)
    return log_p, n_pieces


def score(docs: DataFrame, vocabulary: str, folds: int = 7, fold: int = 2, most_common: int = 300_000) -> DataFrame:
    """One row per document with its log10 probability.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (add-one smoothed word frequencies) and ``score`` (the
    lattice model). Training texts are those outside the held-out fold. Null
    counts as an empty text, which is one end; repeated rows each get their own
    row.

    The scores of the ``most_common`` words travel to every task. All other
    words are joined to theirs, so a word that a third of the texts hold is
    never shuffled.
    """
    spark = docs.sparkSession
    train = ~held_out(F.col("doc_id"), folds, fold)
    docs = documents(docs)
    counts = write_and_read(count_words(docs, train), new_table_path(spark, "word-counts"))
    ends = docs.filter(train).count()
    words, different = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    total, kinds = words + ends, different + (ends > 0)
    pieces, log_p = read_vocabulary(vocabulary)
    log_p, n_pieces = fit_pieces(counts, pieces, log_p)
    end_share = (ends + 1) / (n_pieces + ends + 2)
    lattice = Lattice(pieces, log_p, end_share=end_share)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            c = batch["c"].to_numpy(float)
            model = lattice.log_likelihood(batch["word"].tolist()) / np.log(10)
            yield pd.DataFrame({"key": batch["key"], "n": batch["n"], "known": c > 0, "model": model,
                                "base": np.log10((c + 1) / (total + kinds + 1))})

    weighed = write_and_read(
        counts.select("word", F.xxhash64("word").alias("key"), "n", "c").mapInPandas(weigh, "key long, n long, known boolean, model double, base double"),
        new_table_path(spark, "word-scores"))
    common = weighed.filter(F.col("n") >= common_threshold(weighed, most_common)).toPandas().sort_values("key")
    keys = common["key"].to_numpy(np.int64)
    values = np.vstack([common[["known", "model", "base"]].to_numpy(float), np.zeros((1, 3))])
    end = np.array([ends > 0, np.log10(end_share), np.log10((ends + 1) / (total + kinds + 1))], float)

    def add_common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            sums, sizes, rare_keys, rare_counts = [], [], [], []
            for text in batch["text"]:
                found = Counter(words_of(text))
                n = np.fromiter(found.values(), np.int64, len(found))
                key = np.fromiter((digest(w, 42) for w in found), np.uint64, len(found)).view(np.int64)
                at = np.searchsorted(keys, key)
                hit = np.zeros(len(key), bool)
                inside = at < len(keys)
                hit[inside] = keys[at[inside]] == key[inside]
                sums.append(n[hit] @ values[at[hit]] + end)
                sizes.append(n.sum() + 1)
                rare_keys.append(key[~hit])
                rare_counts.append(n[~hit])
            s = np.array(sums).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": sizes, "known": s[:, 0], "model": s[:, 1],
                                "base": s[:, 2], "rare": rare_keys, "times": rare_counts})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    partial = docs.select("doc_id", (~train).alias("held_out"), "text").mapInPandas(
        add_common, f"doc_id {id_type}, held_out boolean, n_tokens long, known double, model double, base double, rare array<long>, times array<long>")
    partial = write_and_read(partial.withColumn("row", F.monotonically_increasing_id()), new_table_path(spark, "word-sums"))
    rare = partial.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("key"), F.col("w.times").alias("times"))
    parts = [F.sum(F.col("times") * F.col(c).cast("double")).alias(f"more_{c}") for c in ("known", "model", "base")]
    more = rare.join(weighed.drop("n"), "key").groupBy("row").agg(*parts)
    whole = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("known", "model", "base")}
    return partial.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", whole["known"].cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole["base"].alias("base_score"), whole["model"].alias("score"))
