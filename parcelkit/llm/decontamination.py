"""Benchmark passages in documents.

Windows as long as a benchmark item are compared with the items by SimHash,
through an index that misses no fingerprint within its radius, and then exactly
by their five-word shingles. Two texts without a common shingle have no
similarity at all, so windows are only laid where a document holds a shingle of
an item, and only looked up among the items that laid them. Everything here is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.llm.text import documents, let, without

SHINGLE = 5
SIMILARITY = 0.8
# A similarity of 0.8 leaves about 10 of 64 bits different; more than 19 happens less than once in a thousand.
MAX_BITS = 19
# Benchmark shingles up to this number (about 40 bytes each) are sent to every task; more are joined by shuffling.
BROADCAST_SHINGLES = 2_000_000


def shingle_hashes(text: Column) -> Column:
    """The hashes of a text's five-word shingles, in text order, repeats
    included. Words are runs of letters and digits in lower case. A shorter text
    is one shingle; a text without words has none."""
    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
        return (
            F.when(F.size(words) >= SHINGLE, F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))
            .when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return let(F.transform(found, lambda x: F.xxhash64(x)), shingles)


def simhash(shingles: Column) -> Column:
    """64-bit SimHash of an array of hashes: a bit is set if over half of them have it.

    Four counters of 16 bits share one long, so 16 sums count all 64 bits.
    """
    def shifted(x: Column, bits: Column) -> Column:
        return F.call_function("shiftrightunsigned", x, bits)

    def bits(lanes: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            count = shifted(F.get(lanes, i % 16), F.floor(i / 16).cast("int") * 16).bitwiseAND(F.lit(0xFFFF))
            return F.when(count * 2 > F.size(shingles), total.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))).otherwise(total)

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)

    return let(F.transform(F.sequence(F.lit(0), F.lit(15)), lambda j: F.aggregate(
        shingles, F.lit(0).cast("long"), lambda total, h: total + shifted(h, j).bitwiseAND(F.lit(0x0001000100010001)))), bits)


def blocks(fingerprint: Column, max_bits: int) -> Column:
    """The fingerprint cut into ``max_bits + 1`` numbered blocks. Fingerprints
    that differ in at most ``max_bits`` bits agree on at least one block."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return F.array(*[
        F.struct(F.lit(n).alias("block"), F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
        for n, (low, high) in enumerate(zip(cuts, cuts[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over sum of the larger number of occurrences of each shingle."""
    def total(pick) -> Column:
        return F.aggregate(F.array_union(a, b), F.lit(0), lambda s, x: s + pick(F.size(F.filter(a, lambda y: y == x)), F.size(F.filter(b, lambda y: y == x))))

    plain = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    return F.when(plain, F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).otherwise(total(F.least) / total(F.greatest))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, item_id, similarity, start_shingle)`` for every document that
    holds a passage like a benchmark item, at its best place.

    Null and empty texts match nothing. Repeated documents or items with one id
    count once. An item under five words is found only as a whole document.
    """
    # As a struct, an item's id also meets itself where it is null.
    items = benchmark.select(F.struct(q("item_id")).alias("of"), shingle_hashes(q("text")).alias("item")).filter(F.size("item") > 0)
    items = items.withColumn("size", F.size("item"))
    parts = items.select("of", "size", F.posexplode("item").alias("offset", "shingle")).distinct()
    if parts.count() <= BROADCAST_SHINGLES:
        parts = F.broadcast(parts)
    texts = documents(docs)
    held = texts.select("doc_id", F.posexplode(shingle_hashes(F.col("text"))).alias("at", "shingle"))
    laid = held.join(parts, "shingle").groupBy("doc_id", (F.col("at") - F.col("offset")).alias("start"), "size").agg(F.collect_set("of").alias("items"))
    windows = laid.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "items")).alias("windows"))

    def cut(shingles: Column) -> Column:
        return F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["size"].alias("size"), w["items"].alias("items"), F.slice(
            shingles, F.greatest(w["start"], F.lit(0)) + 1, w["size"] + F.least(w["start"], F.lit(0))).alias("window")))

    found = texts.join(windows, "doc_id").select("doc_id", F.explode(let(shingle_hashes(F.col("text")), cut)).alias("w")).select("doc_id", "w.*")
    found = found.withColumn("fa", simhash(F.col("window"))).withColumn("of", F.explode("items")).drop("items")
    index = items.withColumn("fb", simhash(F.col("item"))).withColumn("b", F.explode(blocks(F.col("fb"), max_bits)))
    probe = found.withColumn("b", F.explode(blocks(F.col("fa"), max_bits)))
    near = probe.join(index, ["of", "size", "b"]).filter(F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)
    near = near.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item"))).filter(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return near.groupBy("doc_id", "of").agg(best).select("doc_id", "of.item_id", "best.similarity", F.greatest(-F.col("best.back"), F.lit(0)).alias("start_shingle"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return without(docs, benchmark_passages(docs, benchmark).select("doc_id"))
