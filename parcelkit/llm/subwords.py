"""Encoding text into the pieces of an existing vocabulary, and back.

A word's possible pieces form a lattice, and the cheapest path through it gives
the word's parts. Spark counts the words of all texts; common ones are segmented
once for the whole corpus and looked up by every task. The rest is segmented in
the task that meets it, so that texts never move.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.llm.lattice_model import read_vocabulary
from parcelkit.llm.text import common_threshold, count_words, documents, in_parts
from parcelkit.sources.storage import new_table_path, write_and_read

# Letters, digits or other signs with the space before them, a line break, or a run of spaces. Pieces hold one kind of
# character, so cutting here loses none and leaves far fewer different words. Longer runs are cut, and no piece crosses a cut.
UNIT = re.compile(r" ?[^\W\d_]{1,48}| ?(?:[^\w \n]|_){1,48}| ?\d{1,48}|\n| {1,48}")
UNKNOWN_COST = 10_000  # beyond the costliest piece


def units(text: str | None) -> list[str]:
    return UNIT.findall(text or "")


def read_pieces(path: str) -> tuple[list[tuple[str, int]], dict[str, int], np.ndarray, dict[int, bytes]]:
    """A SentencePiece model file as rows ``(piece, cost)``, the id of every
    piece, the ids of the 256 byte pieces, and the bytes of every id.

    The vocabulary's mark for a space is written as a space. Costs are negated
    log probabilities in thousandths, so that sums are exact.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, log_p = read_vocabulary(path)
    ids = {piece.replace("▁", " "): model.piece_to_id(piece) for piece in pieces}
    content = {i: piece.encode("utf-8") for piece, i in ids.items()}
    byte_ids = np.zeros(256, np.int32)
    for i in filter(model.is_byte, range(model.get_piece_size())):
        byte = int(model.id_to_piece(i)[3:5], 16)
        byte_ids[byte], content[i] = i, bytes([byte])
    return list(zip(ids, np.round(-1e3 * log_p).astype(int).tolist())), ids, byte_ids, content


class Segmenter:
    """Cuts words into the pieces whose costs sum to the least.

    Of equal paths, the one whose last piece is longest wins. A character that is
    no piece is a part too, at the cost ``unknown``.
    """

    def __init__(self, pieces: list[tuple[str, int]], unknown: int):
        # Every beginning of a piece, so that a search ends where no longer piece can follow.
        self.costs = {p[:k]: math.inf if k > 1 else unknown for p, _ in pieces for k in range(1, len(p) + 1)} | dict(pieces)
        self.unknown = unknown

    def parts(self, word: str) -> list[str]:
        cost_of, size = self.costs.get, len(word)
        least, last = [0] + [math.inf] * size, [0] * (size + 1)
        for i, so_far in enumerate(least):
            for j in range(i + 1, size + 1):
                cost = cost_of(word[i:j])
                if cost is None:
                    if j > i + 1:
                        break
                    cost = self.unknown
                cost += so_far
                if cost < least[j]:
                    least[j], last[j] = cost, i
        found = []
        while size:
            found.append(word[last[size]:size])
            size = last[size]
        return found[::-1]


def segment(words: DataFrame, pieces: DataFrame, longest: int, unknown: int, keys: list[str]) -> DataFrame:
    """The best segmentation of each ``word``: the columns ``keys`` and its ``parts``.
    ``pieces`` holds ``(piece, cost)``; those of more than ``longest`` characters aren't used."""
    segmenter = Segmenter(pieces.filter(F.char_length("piece") <= longest).select("piece", "cost").collect(), unknown)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keys].assign(parts=[segmenter.parts(w) for w in batch["word"]])

    columns = words.select(*dict.fromkeys([*keys, "word"]))
    return columns.mapInPandas(cut, T.StructType([*[columns.schema[k] for k in keys], T.StructField("parts", T.ArrayType(T.StringType()))]))


def flatten(parts: Iterable, ids: dict[str, int], byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several words in a row, characters outside the vocabulary as
    their byte pieces, and the number of ids of each word."""
    out: list[int] = []
    ends = [0]
    for row in parts:
        for part in row:
            out.extend([ids[part]] if part in ids else byte_ids[list(part.encode("utf-8"))])
        ends.append(len(out))
    return np.array(out, np.int32), np.diff(ends)


class KnownWords:
    """Segmented words, the most common first, as flat text and flat arrays: small to collect and to send."""

    def __init__(self, segmented: DataFrame, ids: dict[str, int], byte_ids: np.ndarray):
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                flat, sizes = flatten(batch["parts"], ids, byte_ids)
                lengths = np.array([len(w) for w in batch["word"]], np.uint8)
                yield pd.DataFrame({"letters": ["".join(batch["word"])], "lengths": [lengths.tobytes()], "flat": [flat.tobytes()],
                                    "sizes": [sizes.astype(np.uint8).tobytes()]})

        packs = segmented.orderBy(F.desc("n"), "word").select("word", "parts").mapInPandas(
            pack, "letters string, lengths binary, flat binary, sizes binary").collect()
        self.letters = "".join(p.letters for p in packs)
        self.lengths = np.frombuffer(b"".join(p.lengths for p in packs), np.uint8)
        self.flat = np.frombuffer(b"".join(p.flat for p in packs), np.int32)
        self.sizes = np.frombuffer(b"".join(p.sizes for p in packs), np.uint8)

    @cached_property
    def index(self) -> dict[str, int]:
        ends = self.lengths.cumsum(dtype=np.int64).tolist()
        return {self.letters[i:j]: k for k, (i, j) in enumerate(zip([0, *ends], ends))}


def encode(docs: DataFrame, vocabulary: str, most_common: int = 600_000, decoded: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_pieces`` and ``piece_ids``, and on
    request the text that these give back as ``decoded``.

    The whole text is encoded, white space included, and :func:`decoder` gives
    it back exactly. Null and empty texts have no pieces; repeated rows each get
    their own row.
    """
    spark = docs.sparkSession
    rows, ids, byte_ids, content = read_pieces(vocabulary)
    pieces = spark.createDataFrame(pd.DataFrame(rows, columns=["piece", "cost"]), "piece string, cost long")
    longest, unknown = max(len(r[0]) for r in rows), max(r[1] for r in rows) + UNKNOWN_COST

    counts = write_and_read(count_words(documents(docs), F.lit(True), units, least=2), new_table_path(spark, "unit-counts"))
    common = counts.filter(F.col("n") >= common_threshold(counts, most_common)).select("word", "n")
    common = common.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "word")
    known = KnownWords(segment(common, pieces, longest, unknown, ["word", "n"]), ids, byte_ids)
    segmenter = Segmenter(rows, unknown)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = known.index
        for part in in_parts(batches):
            # Every text as numbers of known words, followed by numbers of the other words of these texts.
            others: dict[str, int] = {}
            cells = []
            for text in part["text"]:
                found = units(text)
                row = np.fromiter(map(words.get, found, repeat(-1)), np.int64, len(found))
                for k in np.flatnonzero(row < 0).tolist():
                    row[k] = others.setdefault(found[k], len(words) + len(others))
                cells.append(row)
            more, more_sizes = flatten(map(segmenter.parts, others), ids, byte_ids)
            flat, sizes = np.concatenate([known.flat, more]), np.concatenate([known.sizes, more_sizes])
            begin = sizes.cumsum(dtype=np.int64) - sizes
            out = [_gather(flat, begin[row], sizes[row]) for row in cells]
            result = pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_pieces": [len(x) for x in out], "piece_ids": out})
            yield result.assign(decoded=[join_pieces(x, content) for x in out]) if decoded else result

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return documents(docs).mapInPandas(write, f"doc_id {id_type}, n_pieces long, piece_ids array<int>" + ", decoded string" * decoded)


def _gather(flat: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ids of consecutive words, each ``size`` ids from ``begin`` on."""
    return flat[np.arange(size.sum()) + np.repeat(begin - (size.cumsum() - size), size)]


def join_pieces(ids: np.ndarray, content: dict[int, bytes]) -> str:
    return b"".join(map(content.__getitem__, ids.tolist())).decode("utf-8", "replace")


def decoder(spark: SparkSession, vocabulary: str) -> Callable:
    """A column function from ``piece_ids`` to text."""
    content = read_pieces(vocabulary)[3]

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([join_pieces(row, content) for row in ids], dtype=object)

    return decode


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The encoded documents with the text that their pieces give back as ``decoded``."""
    return encode(docs, vocabulary, decoded=True)
