"""How the tokens of two vocabularies lie over each other.

Both tokenizers cut the same bytes. Two tokens are linked where their bytes
overlap, and a text falls into groups at the places where both have a cut. How
often two tokens are linked in the whole corpus tells which one stands for which.

The counts are kept as one array. A minimal perfect hash function gives every pair
of tokens that occurs its own place there, and the pair itself is kept beside its
count to tell it from any other. The documents are aligned twice: to count, and to
look the counts up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.perfect_hash import PerfectHash
from parcelkit.llm.text import documents, in_parts
from parcelkit.sources.storage import new_table_path, write_and_read

# How the byte-level vocabulary splits a text before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Counts of up to this many different pairs (64 MB) are sent to every task; more are joined by shuffling.
PAIRS_IN_MEMORY = 4_000_000
COUNTED_IN_MEMORY = 2_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if
    it is visible in Latin-1, else the next free one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """A byte-level vocabulary (its JSON file) and a SentencePiece model, read once and sent to the tasks."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        letters = byte_letters()
        with open(byte_vocabulary, encoding="utf-8") as file:
            description = json.load(file)
        special = {t["id"] for t in description["added_tokens"]}
        self.ranks = {bytes(map(letters.__getitem__, token)): k for token, k in description["model"]["vocab"].items() if k not in special}
        with open(piece_model, "rb") as file:
            self.model = file.read()

    @cached_property
    def bytes_encoding(self):
        import tiktoken

        return tiktoken.Encoding("byte-level", pat_str=SPLITS, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        model = self.pieces
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode("utf-8") for i, p in enumerate(names)]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of bytes of every token of both vocabularies, by id."""
        a = np.zeros(max(self.ranks.values()) + 1, np.int64)
        a[list(self.ranks.values())] = [len(t) for t in self.ranks]
        return a, np.array([len(p) for p in self.piece_bytes], np.int64)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers for a space and the text; none if either doesn't give back its bytes."""
        if not text:
            return [], []
        a, b = self.bytes_encoding.encode_ordinary(" " + text), self.pieces.encode(text)
        whole = (" " + text).encode("utf-8")
        same = self.bytes_encoding.decode_bytes(a) == whole and b"".join(map(self.piece_bytes.__getitem__, b)) == whole
        return (a, b) if same else ([], [])


@dataclass
class Alignment:
    """The tokens of several texts in a row, and their links in the order of the text."""

    a: np.ndarray  # ids of all texts' tokens
    b: np.ndarray
    n_a: np.ndarray  # per text
    n_b: np.ndarray
    link_a: np.ndarray  # per link: its token's position in a
    link_b: np.ndarray
    cut: np.ndarray  # per link: both tokens end here

    @property
    def link_text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_a)), self.n_a)[self.link_a]

    def pairs(self, pieces: int) -> np.ndarray:
        """Each link's two ids as one number, for a second vocabulary of ``pieces`` tokens."""
        return self.a[self.link_a] * pieces + self.b[self.link_b]

    def groups(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        if not len(self.cut):
            return [""] * len(self.n_a)
        group = self.cut.cumsum() - self.cut
        last_a, last_b = np.append(np.diff(self.link_a) > 0, True), np.append(np.diff(self.link_b) > 0, True)
        group_a, group_b = group[last_a], group[last_b]
        ends_a, ends_b = self.cut[last_a], self.cut[last_b]
        sizes_a, sizes_b = np.bincount(group_a).cumsum(), np.bincount(group_b).cumsum()
        words = np.empty(len(self.a) + len(self.b), object)
        # Before a token stand those of its own side, and those of the other side's groups that come first.
        words[np.arange(len(self.a)) + np.append(0, sizes_b)[group_a]] = [f"{t}{'|' if e else ','}" for t, e in zip(self.a.tolist(), ends_a.tolist())]
        words[np.arange(len(self.b)) + sizes_a[group_b]] = [f"{t}{';' if e else ','}" for t, e in zip(self.b.tolist(), ends_b.tolist())]
        ends = (self.n_a + self.n_b).cumsum().tolist()
        return ["".join(words[i:j])[:-1] for i, j in zip([0, *ends], ends)]


def align_texts(tokenizers: Tokenizers, texts: pd.Series) -> Alignment:
    """Lays the tokens of both vocabularies over each other, for each text."""
    encoded = [tokenizers.encode(t) for t in texts]
    a, b = (np.array([i for pair in encoded for i in pair[side]], np.int64) for side in (0, 1))
    n_a, n_b = (np.array([len(pair[side]) for pair in encoded], np.int64) for side in (0, 1))
    lengths_a, lengths_b = tokenizers.lengths
    ends_a, ends_b = lengths_a[a].cumsum(), lengths_b[b].cumsum()
    is_end = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
    is_end[0, ends_a] = is_end[1, ends_b] = True
    # Between two neighbouring ends lies exactly one token of either side: one link.
    at_a, at_b = is_end[:, is_end.any(axis=0)]
    return Alignment(a, b, n_a, n_b, at_a.cumsum() - at_a, at_b.cumsum() - at_b, at_a & at_b)


def count_pairs(rows: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How often each pair of tokens is linked, as ``pair`` and ``n``; a pair has one row per task or a few."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for part in in_parts(batches):
            pairs, n = np.unique(align_texts(tokenizers, part["text"]).pairs(len(tokenizers.piece_bytes)), return_counts=True)
            kept = pd.concat([kept, pd.Series(n, pairs)])
            if len(kept) > COUNTED_IN_MEMORY:
                kept = kept.groupby(level=0).sum()
                if len(kept) > COUNTED_IN_MEMORY // 2:
                    yield pd.DataFrame({"pair": kept.index, "n": kept.array})
                    kept = kept.iloc[:0]
        kept = kept.groupby(level=0).sum()
        yield pd.DataFrame({"pair": kept.index.astype("int64"), "n": kept.array})

    return rows.select("text").mapInPandas(count, "pair long, n long")


@dataclass
class PairCounts:
    """The counts of all pairs, in the order of their hash function."""

    places: PerfectHash
    pairs: np.ndarray
    n: np.ndarray
    highest: np.ndarray  # by id of the second vocabulary

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's count; 0 for one that was never counted."""
        places = self.places(pairs)
        return np.where(self.pairs[places] == pairs, self.n[places], 0) if len(self.pairs) else np.zeros(len(pairs), np.int64)


def sum_counts(counted: DataFrame, pairs: np.ndarray, pieces: int) -> PairCounts:
    """Adds the tasks' counts up: every task fills an array with a place for each
    of ``pairs``, and the arrays are added in a tree."""
    places = PerfectHash(pairs)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(places.size, np.int64)
        for batch in batches:
            np.add.at(n, places(batch["pair"].to_numpy()), batch["n"].to_numpy())
        yield pd.DataFrame({"n": [n.tobytes()]})

    tasks = counted.coalesce(max(counted.sparkSession.sparkContext.defaultParallelism, 1)).mapInPandas(fill, "n binary")
    n = tasks.rdd.map(lambda row: np.frombuffer(row["n"], np.int64)).treeReduce(np.add, depth=4) if len(pairs) else np.zeros(0, np.int64)
    ordered = np.empty_like(pairs)
    ordered[places(pairs)] = pairs
    highest = np.zeros(pieces, np.int64)
    np.maximum.at(highest, ordered % pieces, n)
    return PairCounts(places, ordered, n, highest)


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str, in_memory: int = PAIRS_IN_MEMORY) -> DataFrame:
    """One row per document: ``doc_id``, the number of tokens of both vocabularies
    (``n_a``, ``n_b``), of groups and of links; ``n_best``, the links to the token
    that is linked most often with this one of the second vocabulary; ``count_sum``,
    the links' counts added up; and the ``groups`` as text.

    Every text is encoded with a space before it. Null and empty texts, and those
    that a tokenizer doesn't give back exactly, have no tokens: zeros and an empty
    text. Repeated rows each count and each get their own row.

    Up to ``in_memory`` different pairs are looked up in the tasks; the counts of
    more are joined to the documents' pairs.
    """
    spark, tokenizers = docs.sparkSession, Tokenizers(byte_vocabulary, piece_model)
    pieces = len(tokenizers.piece_bytes)
    rows = documents(docs)
    counted = write_and_read(count_pairs(rows, tokenizers), new_table_path(spark, "token-pairs"))
    distinct = write_and_read(counted.select("pair").distinct(), new_table_path(spark, "distinct-token-pairs"))
    few = distinct.count() <= in_memory
    counts = sum_counts(counted, distinct.toPandas()["pair"].to_numpy(np.int64), pieces) if few else None

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches):
            found = align_texts(tokenizers, part["text"])
            pairs, text, size = found.pairs(pieces), found.link_text, len(part)
            out = {"doc_id": part["doc_id"].to_numpy(), "n_a": found.n_a, "n_b": found.n_b, "n_groups": np.bincount(text[found.cut], minlength=size),
                   "n_links": np.bincount(text, minlength=size)}
            if counts:
                n = counts(pairs)
                out["n_best"] = np.bincount(text[n == counts.highest[pairs % pieces]], minlength=size)
                out["count_sum"] = np.append(0, n.cumsum())[np.append(0, out["n_links"].cumsum())]
                out["count_sum"] = np.diff(out["count_sum"])
            else:
                out["pairs"] = np.split(pairs, out["n_links"].cumsum()[:-1])
            yield pd.DataFrame(out | {"groups": found.groups()})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
    if few:
        return rows.mapInPandas(look_up, columns + "n_best long, count_sum long, groups string")
    aligned = rows.mapInPandas(look_up, columns + "pairs array<long>, groups string").withColumn("row", F.monotonically_increasing_id())
    aligned = write_and_read(aligned, new_table_path(spark, "aligned-texts"))
    totals = counted.groupBy("pair").agg(F.sum("n").alias("n"))
    totals = totals.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % pieces)))
    used = aligned.select("row", F.explode("pairs").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    sums = used.join(totals, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        *aligned.columns[:5], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups")
