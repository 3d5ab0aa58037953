"""Language identification from character n-grams.

TF-IDF weighted n-grams of one to three characters feed a sparse multinomial
logistic regression. It is trained by follow-the-regularised-leader with an
elastic-net penalty and calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.ftrl import FtrlClassifier, fit_temperature, softmax
from parcelkit.llm.text import documents, held_out

FEATURES = 1 << 15
# Odd multipliers that mix the code points of an n-gram into one bucket number.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
BLOCK = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray:
    """Occurrences of every n-gram bucket in the whole text."""
    total = np.zeros(FEATURES, dtype=np.int64)
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    # Blocks overlap by two characters, so that long texts need little memory and lose no n-gram.
    for start in range(0, len(points), BLOCK):
        block = points[start:start + BLOCK + 2].astype(np.uint64)
        fresh = min(BLOCK, len(block))
        mixed = np.zeros(len(block), dtype=np.uint64)
        for n in range(1, 4):
            if len(block) < n:
                break
            mixed = (mixed[:len(block) - n + 1] + block[n - 1:] * MIX[n - 1]) * np.uint64(0xFF51AFD7ED558CCD)
            total += np.bincount((mixed[:fresh] >> np.uint64(49)).astype(np.int64), minlength=FEATURES)
    return total


def tf_idf(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero buckets with their unit-length TF-IDF weights."""
    counts = ngram_counts(text)
    index = np.flatnonzero(counts)
    value = np.log1p(counts[index]) * idf[index]
    return index, value / max(np.sqrt((value**2).sum()), 1e-12)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, rows = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen += ngram_counts(text) > 0
        rows += len(batch)
    bucket = np.flatnonzero(seen)
    yield pd.DataFrame({"bucket": np.append(bucket, -1), "n": np.append(seen[bucket], rows)})


def fit(docs: DataFrame, rows_per_language: int = 1000, epochs: int = 4, folds: int = 4, fold: int = 2) -> dict:
    """Learns a model from the text and ``lang`` of the training folds.

    Document frequencies cover every training document. The weights are fitted
    on at most ``rows_per_language`` documents of each language, a fifth of
    which sets the temperature.
    """
    train = documents(docs, "lang").filter(~held_out(F.col("doc_id"), folds, fold) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = train.select("text").mapInPandas(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    frequency = np.zeros(FEATURES + 1)
    for bucket, n in counts:
        frequency[bucket] = n
    idf = np.log((1.0 + frequency[-1]) / (1.0 + frequency[:-1])) + 1.0

    # Only ids are ranked, first within shares of a language, so that a common one is spread over many tasks.
    ids, order = train.select("lang", "doc_id").withColumn("share", F.xxhash64("doc_id") % 64), [F.xxhash64("doc_id"), "doc_id"]
    for by in (["lang", "share"], ["lang"]):
        ids = ids.withColumn("k", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("k") <= rows_per_language)
    sample = train.join(F.broadcast(ids.groupBy("lang", "doc_id").agg(F.min("k").alias("k"))), ["lang", "doc_id"])

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            xs = [tf_idf(t, idf) for t in batch["text"]]
            yield pd.DataFrame({"k": batch["k"], "lang": batch["lang"], "i": [i.astype(np.int16).tobytes() for i, _ in xs],
                                "v": [v.astype(np.float32).tobytes() for _, v in xs]})

    rows = sorted(sample.select("k", "lang", "text").mapInPandas(examples, "k int, lang string, i binary, v binary").collect(),
                  key=lambda r: (r.k, r.lang))
    languages = sorted({r.lang for r in rows})
    model = FtrlClassifier(FEATURES, max(len(languages), 1), alpha=1.0, l1=0.05, l2=0.01)
    data = [(np.frombuffer(r.i, np.int16).astype(np.int64), np.frombuffer(r.v, np.float32).astype(float), languages.index(r.lang)) for r in rows]
    target = np.eye(max(len(languages), 1))
    for _ in range(epochs):
        for j, (i, v, y) in enumerate(data):
            if j % 5:
                model.learn(i, v, target[y])
    weights, bias = model.weights()
    back = data[::5]
    scores = np.array([v @ weights[i] + bias for i, v, _ in back]).reshape(len(back), len(bias))
    return {"languages": languages, "idf": idf, "weights": weights, "bias": bias,
            "temperature": fit_temperature(scores, np.array([y for _, _, y in back], dtype=int))}


def identify(docs: DataFrame, model: dict, folds: int = 4, fold: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    The prediction reads the whole text and nothing else. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if no
    language could be learned. Repeated rows each get their own row.
    """
    languages = np.array([*model["languages"], "und"], dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, sure = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
        for k, text in enumerate(texts):
            if len(languages) > 1 and text and any(map(str.isalpha, text)):
                i, v = tf_idf(text, model["idf"])
                p = softmax((v @ model["weights"][i] + model["bias"]) / model["temperature"])
                best[k], sure[k] = p.argmax(), p.max()
        return pd.DataFrame({"lang_pred": languages[best], "score": sure})

    scored = documents(docs).select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), predict("text").alias("p"))
    return scored.select("doc_id", "held_out", "p.lang_pred", "p.score")
