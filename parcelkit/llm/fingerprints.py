"""Document fingerprints from closed syncmers.

A window of words is an anchor if the smallest hash among its inner word pairs
lies at the window's first or last pair. Whether it is one depends on the
window's own words alone, so an edit elsewhere moves no anchor, and shared
passages keep the same anchors at the same distances. An anchor is therefore
matched by position too: it counts together with the distance to the next one,
so scattered single matches are no likeness. Everything here is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.text import documents, let

# Inner pairs in a window: seven words hold six pairs, of which about two in six windows keep the smallest at an edge.
PAIRS = 6


def anchors(text: Column) -> Column:
    """The hashes of a text's anchors and of their distances to the next, in text order.

    Words are runs of up to eight characters other than white space, so text
    written without spaces has anchors too. A text too short for a window, or
    without an anchor, has one anchor made of all its words; a text without
    words has none.
    """
    def closed(pairs: Column) -> Column:
        def at(i: Column, k: int) -> Column:
            return F.get(pairs, i + k)

        found = F.filter(F.sequence(F.lit(0), F.size(pairs) - PAIRS), lambda i: (
            F.least(at(i, 0), at(i, PAIRS - 1)) <= F.least(*[at(i, k) for k in range(1, PAIRS - 1)])))
        return let(found, lambda places: F.transform(places, lambda i, n: F.hash(
            *[at(i, k) for k in range(0, PAIRS, 2)], at(i, PAIRS - 1), F.get(places, n + 1) - i)))

    def found(words: Column) -> Column:
        rest = F.size(words) - 1
        pairs = F.zip_with(F.slice(words, F.lit(1), rest), F.slice(words, F.lit(2), rest), lambda x, y: F.xxhash64(x, y))
        return F.when(F.size(words) > PAIRS, let(pairs, closed)).otherwise(F.array().cast("array<int>"))

    def or_whole(words: Column) -> Column:
        whole = F.when(F.size(words) > 0, F.array(F.hash(words))).otherwise(F.array().cast("array<int>"))
        return let(found(words), lambda a: F.when(F.size(a) > 0, a).otherwise(whole))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]{1,8}"), F.lit(0))
    return let(F.transform(words, lambda x: F.xxhash64(x)), or_whole)


def written(anchors: str) -> Column:
    """Anchors as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(anchors, lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))), 8, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Shared anchors over the mean number of different anchors of two texts; 1
    for two texts without words."""
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def deal_to_ranges(docs: DataFrame, key: str, ranges: int) -> DataFrame:
    """Deals rows to ranges of ``key`` (column ``range``) so that each range also
    holds its successor: the first row of a range goes to the range before it as
    well, and the very first one to the last range, with ``guest`` true.

    The range bounds are keys of the table, so no range is empty.
    """
    bounds, first = docs.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)], 10 * ranges), F.min(key)).first()
    if first is None:
        return docs.withColumns({"range": F.lit(0), "guest": F.lit(False)})
    bounds = sorted({first, *bounds})
    inner = F.split(F.lit(",".join(map(str, bounds[1:]))), ",").cast("array<bigint>") if bounds[1:] else F.array().cast("array<bigint>")
    number = F.size(F.filter(inner, lambda b: b <= F.col(key)))
    before = F.when(F.col(key) == first, F.lit(len(bounds) - 1)).otherwise(number - 1)
    place = F.struct(number.alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col(key).isin(bounds), F.array(place, guest)).otherwise(F.array(place))
    return docs.withColumn("place", F.explode(places)).select("*", "place.*").drop("place")


def fingerprint_documents(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per document, with its fingerprint and that of an edited copy.

    The edited copy has the last half of the text replaced by as much of the
    next document (by ``doc_id``; the first follows the last). Columns:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to
    the copy and to the next document. Null counts as an empty text. Repeated
    rows each get their own row and follow one another in text order.

    Texts move once, to ranges of neighbouring ids.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    texts = documents(docs).withColumn("text", F.coalesce("text", F.lit("")))
    dealt = deal_to_ranges(texts, "doc_id", ranges).repartition("range").withColumn("anchors", anchors(F.col("text")))
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    pairs = dealt.withColumns({"next_text": F.lead("text").over(order), "next_anchors": F.lead("anchors").over(order)}).filter(~F.col("guest"))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (n - half).cast("int")), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    pairs = pairs.withColumns({"n_chars": n.cast("long"), "edited": edited})
    pairs = pairs.withColumn("edited_anchors", anchors(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), written("anchors").alias("fingerprint"),
        written("edited_anchors").alias("edited_fingerprint"), likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"))
