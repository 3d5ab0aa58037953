"""Rules shared by the text operators: words, hold-out folds and bounded samples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import q

# Words are runs of anything but these characters: space, tab, line breaks, vertical tab, form feed.
WORD_BREAKS = r"[\x20\x09-\x0D]+"
# Different words that a task counts before it passes its sums on.
COUNTED_IN_MEMORY = 200_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 with A-Z in lower case.

    ``bytes.lower`` changes only A-Z and ``bytes.split`` splits at exactly the
    characters of ``WORD_BREAKS``.
    """
    return (text or "").encode("utf-8", "replace").lower().split()


def numbered(words: list) -> np.ndarray:
    """A number per word, equal for equal words."""
    numbers = {w: k for k, w in enumerate(set(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def doubled(names: np.ndarray, size: int) -> np.ndarray:
    """Names of all windows of ``2 * size`` items, given those of all windows of
    ``size`` items in the same order. Equal windows have equal names."""
    if len(names) <= size:
        return names[:0]
    return pd.factorize(names[:-size] * (names.max() + 1) + names[size:])[0]


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 1000, characters: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The batches cut into parts of at most ``rows`` rows and about so many
    characters of ``text``, so that a task's memory doesn't grow with the texts."""
    for batch in batches:
        lengths = batch["text"].str.len().fillna(0).to_numpy(np.int64)
        begin = total = 0
        for k, length in enumerate(lengths.tolist()):
            if k > begin and (k - begin == rows or total + length > characters):
                yield batch.iloc[begin:k]
                begin, total = k, 0
            total += length
        if len(batch):
            yield batch.iloc[begin:]


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the rows of the fold kept out of training: the CRC-32 of the id
    as text, modulo ``folds``. A null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % F.lit(folds) == F.lit(fold)


def documents(docs: DataFrame, *more: str) -> DataFrame:
    """Only the id, the text and the named columns, so that no other column of
    the input can clash with a working column."""
    return docs.select(q("doc_id"), q("text"), *[q(c) for c in more])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int, fold: int) -> DataFrame:
    """At most ``rows`` labelled training documents as ``(doc_id, text, label)``.

    The ids with the smallest hashes are taken, a distributed top-n; only that
    bounded list of ids is broadcast to find their texts.
    """
    ids = (
        labels.select(q("doc_id"), q(label).cast("int").alias("label"))
        .filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents(docs).join(F.broadcast(ids), "doc_id")


def count_words(docs: DataFrame, counted: Column, words: Callable = words_of, least: int = 1) -> DataFrame:
    """How often each word occurs: ``word``, ``n`` in all documents, and ``c`` in
    those where ``counted`` is true.

    Tasks count in memory and pass their sums on at a bounded number of words. A
    ``least`` above 1 leaves out what a task saw less often: enough to tell
    common words, at a fraction of the rows.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, rest = Counter(), Counter()

        def flush() -> pd.DataFrame:
            for part in (kept, rest) if least > 1 else ():
                for w in [w for w, n in part.items() if n < least]:
                    del part[w]
            rows = pd.DataFrame({"word": [w if isinstance(w, str) else w.decode("utf-8", "replace") for part in (kept, rest) for w in part],
                                 "n": np.fromiter((n for part in (kept, rest) for n in part.values()), np.int64),
                                 "counted": [True] * len(kept) + [False] * len(rest)})
            kept.clear()
            rest.clear()
            return rows

        for batch in batches:
            for text, yes in zip(batch["text"], batch["counted"]):
                (kept if yes else rest).update(words(text))
                if len(kept) + len(rest) > COUNTED_IN_MEMORY:
                    yield flush()
        if kept or rest:
            yield flush()

    rows = docs.select("text", counted.alias("counted")).mapInPandas(count, "word string, n long, counted boolean")
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("counted"), F.col("n"))), F.lit(0)).alias("c"))


def common_threshold(counts: DataFrame, most: int) -> float:
    """The least ``n`` from which on no more than ``most`` words are as common.

    Read off a histogram of the logarithm of ``n``, whose size depends on
    neither the words nor the documents.
    """
    steps = counts.groupBy(F.ceil(F.log2("n") * 4).alias("step")).count().collect()
    total = 0
    for row in sorted(steps, key=lambda r: -r["step"]):
        total += row["count"]
        if total > most:
            return 2 ** (row["step"] / 4) + 1e-6
    return 0.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    The optimiser may write a column's expression into every place that reads
    it, also inside a lambda that runs once per element; a lambda variable is
    computed before.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in the first column of ``ids``; a null id is in no list."""
    listed = ids.select(F.col(ids.columns[0]).alias("listed")).distinct()
    return docs.join(listed, docs["doc_id"] == listed["listed"], "left_anti")
