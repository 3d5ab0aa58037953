"""Stretches of a text that repeat with a fixed period, found while it is read.

Completed blocks of 1, 2, 4, ... words lie in wait for their next occurrence. A
square, a passage followed at once by itself, has in its first half a whole block
of at least a quarter of the passage, and this block comes again one period
later. That starts a comparison of the text with itself at this distance: back to
where the two begin to agree, and on with every word appended. Squares of one
period that touch are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.text import documents, doubled, in_parts, numbered

LEAST_LENGTH = 12
FIRST_PIECE = 1 << 16
# Short texts are searched together up to so many characters, fewer words than a first piece in most languages.
SEARCHED_TOGETHER = 300_000
ROWS_AT_ONCE = 1 << 22


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two arrays of one length have in common before they first differ."""
    begin, step = 0, 32
    while begin < len(a):
        differs = a[begin:begin + step] != b[begin:begin + step]
        first = int(differs.argmax())
        if differs[first]:
            return begin + first
        begin, step = begin + step, step * 4
    return len(a)


def catchers(least: int, words: int) -> list[tuple[int, int, int]]:
    """``(size, low, high)``: blocks of ``size`` words wait for periods from ``low`` to ``high``.

    A run with period p agrees with itself over ``max(p, least - p)`` words or
    more, and any 2m - 1 words hold a whole aligned block of m.
    """
    def size(p: int) -> int:
        return 1 << ((max(p, least - p) + 1) // 2).bit_length() - 1

    plan, p = [], 1
    while p < words:
        high = p if 2 * p <= least else 4 * size(p) - 2
        while 2 * high + 2 <= least and size(high + 1) == size(p):
            high += 1
        plan.append((size(p), p, high))
        p = high + 1
    return sorted(plan)


class RunFinder:
    """The runs of a sequence of numbers that grows at its end.

    A run is a stretch of ``least`` items or more, and of at least two periods,
    that neither neighbour extends. It is reported with its smallest period. No
    search is made for periods above ``most``.
    """

    def __init__(self, least: int = LEAST_LENGTH, most: int | None = None):
        self.least = least
        self.most = most
        self.items = np.zeros(0, np.int64)
        self.agree: dict[int, tuple[int, int]] = {}  # by period: the last stretch that has it
        self.done: list[tuple[int, int, int]] = []

    def _is_run(self, period: int, begin: int, end: int) -> bool:
        return end - begin >= max(self.least, 2 * period)

    def append(self, items: np.ndarray) -> None:
        """Takes up more items and advances every comparison over them."""
        before = len(self.items)
        self.items = text = np.concatenate([self.items, items])
        for period, (begin, end) in self.agree.items():
            if end == before:
                self.agree[period] = begin, end + agreeing(text[end:], text[end - period:-period])
        names, size = text, 1
        words = len(text) if self.most is None else min(len(text), self.most + 1)
        for wanted, low, high in catchers(self.least, words):
            while size < wanted:
                names, size = doubled(names, size), 2 * size
            if len(names) > low:
                self._catch(names, size, low, high, before)

    def _catch(self, names: np.ndarray, size: int, low: int, high: int, before: int) -> None:
        """Starts a comparison wherever a block comes again within its periods."""
        # Inside a run with a period up to the block's size, blocks only recur at its multiples.
        covered = np.zeros(len(names), np.int64)
        for begin, end, period in [*self.done, *((b, e, p) for p, (b, e) in self.agree.items() if self._is_run(p, b, e))]:
            if period <= size and begin < len(covered):
                covered[begin] = max(covered[begin], end)
        covered = np.maximum.accumulate(covered)
        first = max(before - high - size, 0) // size * size
        padded = np.concatenate([names[first:], np.full(high, -1)])
        blocks = sliding_window_view(padded, high + 1)[::size]
        for rows in range(0, len(blocks), max(ROWS_AT_ONCE // (high - low + 1), 1)):
            part = blocks[rows:rows + max(ROWS_AT_ONCE // (high - low + 1), 1)]
            block, period = np.nonzero(part[:, low:] == part[:, :1])
            block, period = first + (rows + block) * size, period + low
            new = (block + period + size > before) & (block + period + size > covered[block])
            for b, p in zip(block[new].tolist(), period[new].tolist()):
                if p not in self.agree or self.agree[p][1] <= b + p:
                    self._compare(b, p)

    def _compare(self, block: int, period: int) -> None:
        text, again = self.items, block + period
        begin = block - agreeing(text[:block][::-1], text[period:again][::-1])
        end = again + agreeing(text[again:], text[block:len(text) - period])
        if period in self.agree and self._is_run(period, *self.agree[period]):
            self.done.append((*self.agree[period], period))
        self.agree[period] = begin, end

    def runs(self) -> list[tuple[int, int, int]]:
        """All runs so far as ``(start, length, period)``, in this order."""
        smallest: dict[tuple[int, int], int] = {}
        for begin, end, period in [*self.done, *((b, e, p) for p, (b, e) in self.agree.items() if self._is_run(p, b, e))]:
            smallest[begin, end] = min(period, smallest.get((begin, end), period))
        return sorted((begin, end - begin, period) for (begin, end), period in smallest.items())


def find_runs(words: list, least: int = LEAST_LENGTH, longest: int | None = None) -> list[tuple[int, int, int]]:
    """The runs of a whole text, which is appended in pieces that double its length.
    ``longest`` tells how long a run can be, if not as long as the text."""
    numbers, finder, end = numbered(words), RunFinder(least, (len(words) if longest is None else longest) // 2), 0
    while end < len(numbers):
        finder.append(numbers[end:max(2 * end, FIRST_PIECE)])
        end = len(finder.items)
    return finder.runs()


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_LENGTH) -> list[np.ndarray]:
    """The runs of each text, one row (start, length, period) per run.

    All texts are searched as one, as most are too short to be worth a search of
    their own. Each ends with its number, which equals no word and so is in no run.
    """
    joined = [item for k, words in enumerate(texts) for item in (*words, k)]
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    runs = np.array(find_runs(joined, least, max(map(len, texts), default=0)), np.int64).reshape(-1, 3)
    parts = np.split(runs, np.searchsorted(runs[:, 0], begins[1:-1]))
    return [part - (begin, 0, 0) for part, begin in zip(parts, begins[:-1])]


def periodic_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` (``start`` and ``length`` in
    words, and ``period``) and the text ``collapsed`` to the first period of every
    run, with one space between words.

    Case matters. Null and empty texts have no runs and collapse to an empty text;
    repeated rows each get their own row.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches, characters=SEARCHED_TOGETHER):
            texts = [(text or "").encode("utf-8", "replace").split() for text in batch["text"]]
            found, collapsed = runs_of_texts(texts, least), []
            for words, runs in zip(texts, found):
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                collapsed.append(b" ".join([words[k] for k in np.flatnonzero(keep)] if len(runs) else words).decode("utf-8"))
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), **{name: [r[:, k] for r in found] for k, name in enumerate(("start", "length", "period"))},
                                "collapsed": collapsed})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = documents(docs).mapInPandas(read, f"doc_id {id_type}, start array<long>, length array<long>, period array<long>, collapsed string")
    return rows.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_summary(found: DataFrame) -> DataFrame:
    """A row of plain values per document of :func:`periodic_runs`: the number of
    runs, the longest one (of equal ones the first, then the one with the smallest
    period) with how often its period fits in thousandths, and digests of all runs
    and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"), F.sha2(listed, 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, start, period = F.col("best.length"), -F.col("best.col2"), -F.col("best.col3")
    return best.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
