"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit for each bit that most of its shingle
hashes have set. Fingerprints a few bits apart are found without comparing all
of them: the fingerprint is cut into segments, and if two fingerprints differ
in at most ``r`` bits, then at least one segment differs by no more than that
segment's share of ``r``. Enumerating the few values so near to each segment
and fetching their table entries finds every such pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.components import connected_components
from parcelkit.llm.text import documents, without, words_of
from parcelkit.sources.storage import new_table_path, write_and_read

BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole text: a bit is set if it is set in over
    half of the shingle hashes (XXH64 with seed 42). Texts with fewer words
    than a shingle are one shingle; texts without words give zero."""
    words = words_of(text)
    if not words:
        return 0
    total, set_bits = max(len(words) - shingle_words + 1, 1), np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, BLOCK):
        hashes = np.array([digest(join(words[i:i + shingle_words]), 42) for i in range(start, min(start + BLOCK, total))], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * set_bits > total))


def segment_plan(max_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """For each segment: its lowest bit, its width, and the masks that lead to
    every value within the segment's radius.

    The radii are as even as can be with ``sum(radius + 1) = max_bits + 1``. If
    every segment differed by more than its radius, the whole would differ by
    more than ``max_bits``, so no pair is missed. A segment whose share is zero
    needs no look-up.
    """
    width, plan = 64 // segments, []
    for s in range(segments):
        low, share = s * width, (max_bits + 1) // segments + (s < (max_bits + 1) % segments)
        bits = width if s < segments - 1 else 64 - low
        if share:
            plan.append((low, bits, [sum(1 << b for b in flip) for k in range(share) for flip in combinations(range(bits), k)]))
    return plan


def links(prints: DataFrame, max_bits: int = 2, segments: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose distinct fingerprints differ in at most
    ``max_bits`` bits. ``prints`` has one row ``(id, fingerprint)`` per
    distinct fingerprint."""
    fp = F.col("fingerprint")
    tables, probes = [], []
    for number, (low, bits, masks) in enumerate(segment_plan(max_bits, segments)):
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << bits) - 1 if bits < 64 else -1))
        tables.append(F.struct(F.lit(number).alias("segment"), value.alias("value")))
        flips = F.array(*[F.lit(m).cast("long") for m in masks])
        probes.append(F.transform(flips, lambda m: F.struct(F.lit(number).alias("segment"), value.bitwiseXOR(m).alias("value"))))
    table = prints.select(F.col("id").alias("a"), fp.alias("fa"), F.explode(F.array(*tables)).alias("s")).select("a", "fa", "s.*")
    probe = prints.select(F.col("id").alias("b"), fp.alias("fb"), F.explode(F.concat(*probes)).alias("s")).select("b", "fb", "s.*")
    near = (F.col("fa") < F.col("fb")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)
    # Spark sizes the expanded rows like the few bytes they come from and would send all of them to every task: merge them instead.
    return table.hint("merge").join(probe, ["segment", "value"]).filter(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id reachable over links between
    fingerprints at most ``max_bits`` apart.

    Documents with equal fingerprints are one entry of the index, so copies
    cost nothing beyond the first. Null and empty texts have the fingerprint
    zero and are linked like any other; repeated rows each get their own row.
    A null id is its own component unless linked to a document that has one.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    prints = write_and_read(documents(docs).select("doc_id", simhash("text").alias("fingerprint")), new_table_path(spark, "simhash"))
    classes = write_and_read(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), new_table_path(spark, "simhash-classes"))
    found = connected_components(links(classes.filter("id is not null"), max_bits))
    groups = classes.join(found, classes["id"] == found["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each component only the
    document with the smallest id stays, with all its columns. Rows without an
    id stay."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    return without(docs, groups.filter("doc_id <> component_id").select("doc_id"))
