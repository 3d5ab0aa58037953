"""Removal of lines that repeat or nearly repeat an earlier line.

An exact set-similarity join over the different words of each line. Words are
ordered from rare to common, so that two similar lines must share one of their
first few words. Lengths, positions and a 64-bit parity of the word sets rule
out most of the pairs met there; the rest is verified on the whole sets.

A line goes as soon as one earlier line is similar. Where many lines share a word,
each is therefore first compared with the group's earliest and its most copied
line only. Edited copies end there, and never meet each other pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.text import documents, in_parts
from parcelkit.sources.storage import delete_table, new_table_path, write_and_read

# Similar means a Jaccard similarity of at least 4/5. Shorter lines than this many words repeat for good reasons, unless
# they are long all the same, as in scripts without spaces.
LEAST_WORDS = 5
LEAST_CHARACTERS = 40
# Lists of lines up to this size (about 100 MB) are sent to every task; longer ones are joined by shuffling.
BROADCAST_LINES = 4_000_000
# Words are counted by hash in so many slots. A shared slot makes a word look more common, which only costs time.
SLOTS = 1 << 17
COMMON = 500
CHARACTERS_AT_ONCE = 500_000
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash of every word (A-Z in lower case) and the number of its
    line, in the order of the text, and the length of every line in characters."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    letter = ~SPACES[data]
    edges = np.diff(np.concatenate([[0], letter.view(np.int8), [0]]))
    start, length = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - np.flatnonzero(edges == 1)
    breaks = np.flatnonzero(data == ord("\n"))
    characters = np.append(0, ((data & 0xC0) != 0x80).cumsum())
    lines = np.diff(characters[np.concatenate([[0], breaks, [len(data)]])])
    lines[1:] -= 1
    if not len(start):
        return np.zeros(0, np.uint64), start, lines
    # A polynomial in an odd number; every byte counts by its place in the word.
    powers = np.cumprod(np.full(length.max(), 0x9E3779B97F4A7C15, np.uint64))
    first = length.cumsum() - length
    terms = (data[letter].astype(np.uint64) + np.uint64(1)) * powers[np.arange(length.sum()) - np.repeat(first, length)]
    return _mixed(np.add.reduceat(terms, first)), np.searchsorted(breaks, start), lines


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each slot occur in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for part in in_parts(batches, characters=CHARACTERS_AT_ONCE):
            total += np.bincount(_slot(word_hashes("\n".join(part["text"].fillna("")))[0]), minlength=SLOTS)
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = docs.select("text").mapInPandas(count, "total binary").rdd.map(lambda row: np.frombuffer(row["total"], np.int64))
    return parts.treeReduce(np.add, depth=4) if parts.getNumPartitions() else np.zeros(SLOTS, np.int64)


def prefix_size(n: Column | np.ndarray) -> Column | np.ndarray:
    """How many of a set's first words hold one of any similar set's."""
    return (n - n % 5) / 5 + 1


def line_sets(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row per line of at least ``LEAST_WORDS`` words or ``LEAST_CHARACTERS`` characters.

    Columns: ``doc``, ``line`` (from 0), ``words`` (hashes of the different words,
    rare ones first), ``same`` (equal for equal sets), ``parity`` (a bit per word
    modulo 64, flipped by every word of the set) and ``rare`` (how many of the
    words occur fewer than ``COMMON`` times).
    """
    # Frequencies are compared in steps of a hundredth of a doubling; within a step the hash decides.
    steps = (100 * np.log2(counts + 1)).astype(np.uint64)
    common = np.uint64(100 * np.log2(COMMON + 1))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches, characters=CHARACTERS_AT_ONCE):
            texts = part["text"].fillna("")
            h, line, characters = word_hashes("\n".join(texts))
            found = np.bincount(line, minlength=len(characters))
            kept = (found >= LEAST_WORDS) | (found > 0) & (characters >= LEAST_CHARACTERS)
            row, h = np.append(0, kept.cumsum())[line][kept[line]], h[kept[line]]
            if not len(h):
                continue
            key = np.unique(row.astype(np.uint64) << np.uint64(44) | steps[_slot(h)] << np.uint64(32) | h >> np.uint64(32))
            row, step, h = (key >> np.uint64(44)).astype(np.int64), key >> np.uint64(32) & np.uint64(4095), key.astype(np.uint32)
            begin = np.flatnonzero(np.append(True, np.diff(row) > 0))
            per_text = texts.str.count("\n").to_numpy(np.int64) + 1
            number = np.arange(len(characters)) - np.repeat(per_text.cumsum() - per_text, per_text)
            yield pd.DataFrame({
                "doc": np.repeat(part["doc_id"].to_numpy(), per_text)[kept], "line": number[kept], "words": np.split(h.view(np.int32), begin[1:]),
                "same": np.add.reduceat(_mixed(h.astype(np.uint64) + np.uint64(1)), begin).view(np.int64),
                "parity": np.bitwise_xor.reduceat(np.uint64(1) << (h.astype(np.uint64) & np.uint64(63)), begin).view(np.int64),
                "rare": np.add.reduceat(step < common, begin, dtype=np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.filter(F.col("doc_id").isNotNull()).mapInPandas(
        read, f"doc {id_type}, line int, words array<int>, same long, parity long, rare int")


def _entries(lines: DataFrame, open_: Column) -> DataFrame:
    """One row per line and ``word`` of its prefix. ``sizes`` holds the number of the line's
    words, how many of them come before this one, and whether the line may still have to go."""
    sizes = F.shiftleft(F.col("n").cast("long"), 32).bitwiseOR(F.col("at").cast("long") * 2 + F.col("open").cast("long"))
    return lines.withColumn("open", open_).select("*", F.posexplode("prefix").alias("at", "word")).withColumn("sizes", sizes)


def _met(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Pairs of an earlier and a later line that share a first word and may be
    similar, as ``(doc_a, line_a, doc_b, line_b)`` and how much their parities ``differ``."""
    a, b = earlier.alias("a"), later.alias("b")
    na, nb = (F.shiftright(F.col(f"{s}.sizes"), 32) for s in "ab")
    at_a, at_b = (F.shiftright(F.col(f"{s}.sizes").bitwiseAND((1 << 32) - 1), 1) for s in "ab")
    least = F.ceil((na + nb) * 4 / 9)
    differ = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    pairs = a.join(b, F.col("a.word") == F.col("b.word")).filter(
        (F.struct("a.doc", "a.line") < F.struct("b.doc", "b.line"))
        & (na * 5 >= nb * 4) & (nb * 5 >= na * 4)
        & (F.least(na - at_a, nb - at_b) >= least)
        & (differ <= na + nb - 2 * least)
        # Lines already known to go are not compared again. As the condition reads both sides, Spark can't filter one of
        # them first. Both sides also need the same columns, so that a table that meets itself is shuffled once for both.
        & ((F.col("b.sizes").bitwiseAND(1) == 1) | (na < 0)))
    return pairs.select(*[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("doc", "line")], differ.alias("differ"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The later lines ``(doc, line)`` of the pairs that are similar in all their words."""
    places = [pairs.select(F.col(f"doc_{s}").alias("doc"), F.col(f"line_{s}").alias("line")) for s in "ab"]
    words = sets.select("doc", "line", "words").join(_bounded(places[0].union(places[1]).distinct()), ["doc", "line"], "left_semi")
    for s in "ab":
        pairs = pairs.join(words.select(*[F.col(c).alias(f"{c}_{s}") for c in ("doc", "line", "words")]), [f"doc_{s}", f"line_{s}"])
    shared = F.size(F.array_intersect("words_a", "words_b"))
    similar = pairs.filter(shared * 9 >= (F.size("words_a") + F.size("words_b")) * 4)
    return similar.select(F.col("doc_b").alias("doc"), F.col("line_b").alias("line")).distinct()


def _bounded(places: DataFrame) -> DataFrame:
    return F.broadcast(places) if places.count() <= BROADCAST_LINES else places


def similar_lines(sets: DataFrame) -> DataFrame:
    """The places ``(doc, line)`` of the word sets that are similar to another set
    at an earlier place. Each set counts at its first place."""
    spark = sets.sparkSession

    paths = []

    def stored(df: DataFrame, label: str) -> DataFrame:
        paths.append(new_table_path(spark, label))
        return write_and_read(df, paths[-1])

    size = F.size("words")
    row = F.struct("doc", "line", size.alias("n"), "parity", "rare", F.slice("words", F.lit(1), prefix_size(size).cast("int")).alias("prefix"))
    lines = stored(sets.groupBy("same").agg(F.min(row).alias("s"), F.count("*").alias("copies")).select("s.*", "copies"), "different-lines")
    place = ["doc", "line", "sizes", "parity"]

    common = _entries(lines.filter(F.col("rare") < F.size("prefix")), F.lit(True)).filter("at >= rare").select(*place, "copies", "word")
    chosen = common.groupBy("word").agg(F.count("*").alias("lines"), F.min(F.struct(*place)).alias("first"),
                                        F.min(F.struct(-F.col("copies"), *place)).alias("most"))
    most = F.struct(*[F.col(f"most.{c}").alias(c) for c in place])
    pivots = chosen.filter("lines > 1").select("word", F.explode(F.array_distinct(F.array("first", most))).alias("p")).select("word", "p.*")
    nearest = _met(pivots, common.drop("copies")).groupBy("doc_b", "line_b").agg(F.min(F.struct("differ", "doc_a", "line_a")).alias("a"))
    nearest = stored(nearest.select("doc_b", "line_b", "a.doc_a", "a.line_a"), "nearest-lines")
    near = stored(_verified(nearest, sets), "similar-lines")

    known = _bounded(near.withColumn("known", F.lit(True)))
    entries = _entries(lines.join(known, ["doc", "line"], "left"), F.col("known").isNull()).select(*place, "word")
    pairs = stored(_met(entries, entries).drop("differ").distinct(), "line-pairs")
    # The next step takes the most room, and reads neither the different lines nor the nearest ones.
    for path in paths[:2]:
        delete_table(spark, path)
    similar = write_and_read(near.union(_verified(pairs, sets)), new_table_path(spark, "all-similar-lines"))
    for path in paths[2:]:
        delete_table(spark, path)
    return similar


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, ``text`` without repeated lines.

    A line goes if its different words are the same as, or at least 4/5 similar
    to, those of any earlier line, in the order of ``doc_id`` and line number.
    Case (A-Z) doesn't matter. Lines under five words and 40 characters stay, as
    do null and empty texts and rows without an id. Rows that share an id and
    differ in text are read as one document: a line number removed in one is
    removed in all.
    """
    spark = docs.sparkSession
    texts = documents(docs)
    with_words = new_table_path(spark, "line-sets")
    sets = write_and_read(line_sets(texts, word_counts(texts)), with_words)
    places = write_and_read(sets.select("doc", "line", "same"), new_table_path(spark, "line-places"))
    near = similar_lines(sets).withColumn("near", F.lit(True))
    delete_table(spark, with_words)
    first = places.groupBy("same").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n"))
    matched = first.join(near, (F.col("first.doc") == F.col("doc")) & (F.col("first.line") == F.col("line")), "left").select(
        "same", "first", "n", F.coalesce("near", F.lit(False)).alias("near")).filter(F.col("near") | (F.col("n") > 1))
    later = places.join(matched, "same").filter(F.col("near") | (F.struct("doc", "line") > F.col("first")))
    gone = write_and_read(later.groupBy("doc").agg(F.collect_set("line").alias("gone")), new_table_path(spark, "lines-gone"))
    if (gone.agg(F.sum(F.size("gone"))).first()[0] or 0) <= BROADCAST_LINES:
        gone = F.broadcast(gone)

    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda x, k: ~F.array_contains(gone["gone"], k)), "\n")
    text = F.when(gone["gone"].isNull(), docs["text"]).otherwise(kept)
    joined = docs.join(gone, docs["doc_id"] == gone["doc"], "left")
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
