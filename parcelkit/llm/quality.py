"""Text quality from document statistics, scored by gradient-boosted trees.

The trees are grown on binned statistics (histograms of gradients per bin) and
stored as flat arrays, so that a batch of documents walks all trees at once.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.text import documents, held_out, labelled_sample

STATISTICS = [
    "log_words", "log_chars", "chars_per_word", "upper_share", "digit_share", "stop_share", "exclamation_share",
    "symbol_share", "other_bytes_share", "line_share", "distinct_share", "top_word_share", "repeat_share",
    "short_word_share", "repeated_line_share", "words_per_stop",
]


def _bytes_in(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


_UPPER, _LETTER = _bytes_in(bytes(range(65, 91))), _bytes_in(bytes([*range(65, 91), *range(97, 123)]))
_DIGIT, _STOP, _SPACE = _bytes_in(b"0123456789"), _bytes_in(b".,;:?'\"-()"), _bytes_in(b" \t\r\n\v\f")
_HIGH = np.arange(256) >= 128
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | _SPACE | _HIGH)


def statistics(text: str | None) -> np.ndarray:
    """The numbers of ``STATISTICS`` for a whole text; all zero for an empty or null one."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(len(STATISTICS))
    n = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    counts, lines = Counter(words), raw.split(b"\n")
    k, size, stops = len(words), len(raw), n[_STOP].sum()
    return np.array([
        np.log1p(k), np.log1p(size), size / k, n[_UPPER].sum() / max(n[_LETTER].sum(), 1), n[_DIGIT].sum() / size,
        stops / size, n[ord("!")] / size, n[_SYMBOL].sum() / size, n[_HIGH].sum() / size, len(lines) / k,
        len(counts) / k, max(counts.values()) / k, sum(map(eq, words, words[1:])) / k,
        sum(len(w) < 4 for w in counts) / len(counts), 1 - len(set(lines)) / len(lines), k / (1 + stops),
    ])


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
               l2: float = 1.0, least_hessian: float = 1.0) -> dict[str, np.ndarray]:
    """Boosted trees for a 0/1 target, as arrays ``feature``, ``cut`` (trees by
    inner nodes) and ``leaf`` (trees by leaves), plus the starting score.

    Node ``i`` has the children ``2i + 1`` and ``2i + 2``. A node that no split
    improves sends every row to the left.
    """
    rows, width = x.shape
    inner = 2**depth - 1
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    prior = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = np.log(prior / (1 - prior))
    score = np.full(rows, start)
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            local = node - first
            gain_best = np.full(count, 1e-6)
            chosen_bin = np.full(count, bins)
            for f in range(width):
                slot = local * bins + binned[:, f]
                gs = np.bincount(slot, g, count * bins).reshape(count, bins).cumsum(axis=1)
                hs = np.bincount(slot, h, count * bins).reshape(count, bins).cumsum(axis=1)
                total_g, total_h = gs[:, -1:], hs[:, -1:]
                gain = gs**2 / (hs + l2) + (total_g - gs) ** 2 / (total_h - hs + l2) - total_g**2 / (total_h + l2)
                gain[(hs < least_hessian) | (total_h - hs < least_hessian)] = 0
                gain[:, len(edges[f]):] = 0
                b = gain.argmax(axis=1)
                found = gain[np.arange(count), b]
                better = found > gain_best
                gain_best[better], chosen_bin[better] = found[better], b[better]
                feature[t, first:first + count][better] = f
                cut[t, first:first + count][better] = edges[f][b[better]]
            right = binned[np.arange(rows), feature[t, node]] > chosen_bin[local]
            node = 2 * node + 1 + right
        local = node - inner
        leaf[t] = -rate * np.bincount(local, g, inner + 1) / (np.bincount(local, h, inner + 1) + l2)
        score += leaf[t, local]
    return {"feature": feature, "cut": cut, "leaf": leaf, "start": np.array(start)}


def walk_trees(x: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Probability of label 1 for every row, all trees in step."""
    trees, inner = model["feature"].shape
    t, rows = np.arange(trees)[None, :], np.arange(len(x))[:, None]
    node = np.zeros((len(x), trees), np.int64)
    while inner and node.size and node[0, 0] < inner:
        node = 2 * node + 1 + (x[rows, model["feature"][t, node]] > model["cut"][t, node])
    score = model["start"] + model["leaf"][t, node - inner].sum(axis=1)
    return 1 / (1 + np.exp(-score))


def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts], dtype=object)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, folds: int = 5, fold: int = 0) -> dict[str, np.ndarray]:
    """Trees that tell ``labels.quality``, from at most ``sample_rows`` labelled
    training documents. Without any, every score is 0.5."""
    rows = labelled_sample(docs, labels, "quality", sample_rows, folds, fold).select("doc_id", "label", F.pandas_udf(_statistics, "array<double>")("text").alias("x")).collect()
    if not rows:
        none = np.zeros((0, 0))
        return {"feature": none.astype(int), "cut": none, "leaf": none, "start": np.array(0.0)}
    rows.sort(key=lambda r: (r.doc_id, r.label, r.x))
    return grow_trees(np.array([r.x for r in rows]), np.array([float(r.label > 0) for r in rows]))


def score(docs: DataFrame, model: dict[str, np.ndarray], threshold: float = 0.3, folds: int = 5, fold: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (probability of
    good quality) and ``predicted``. Only the whole text is read; null counts as
    empty, and repeated rows each get their own row."""
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        parts = [walk_trees(np.stack([statistics(t) for t in texts[i:i + 1000]]), model) for i in range(0, len(texts), 1000)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    scored = documents(docs).select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), probability("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
