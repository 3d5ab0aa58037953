"""Quality rules for documents, and verdicts on the hosts they come from.

A document that fails a rule badly goes by itself. Weaker signs are worth little
in one document, but a host whose documents fail again and again is a bad source.
How often a host fails is estimated with a beta prior fitted to all hosts: a host
with few documents stays near the common rate, one with many is judged by its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.text import documents, doubled, in_parts, numbered
from parcelkit.sources.storage import new_table_path, write_and_read

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_DOUBLINGS = 3  # windows of 2 ** 3 = 8 words
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# A host goes if by its estimate more than this share of its documents fails any one rule.
MOST_FAILING = 0.5
# Lists of hosts up to this size are sent to every task; longer ones are joined by shuffling.
BROADCAST_HOSTS = 1_000_000


def document_rules() -> dict[str, Column]:
    """Rules that a document alone is dropped for."""
    return {
        "too_short": F.col("n_words") < 20,
        "repeats_itself": 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    }


def host_rules() -> dict[str, Column]:
    """Rules whose failures count against a host, the document rules among them."""
    return document_rules() | {
        "many_symbols": 10 * F.col("n_symbols") > F.col("word_chars"),
        "repeated_lines": 5 * F.col("n_dup_lines") > F.col("n_words"),
        "odd_words": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
    }


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of eight words that occur at least twice."""
    names = numbered(words)
    for k in range(REPEAT_DOUBLINGS):
        names = doubled(names, 1 << k)
    again = np.bincount(names)[names] > 1 if len(names) else np.zeros(0, bool)
    if not again.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:len(again)] += again
    steps[1 << REPEAT_DOUBLINGS:] -= again
    return int((steps.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of a whole text: words, characters in words, symbols,
    lines with a word that repeat an earlier line, and repeated words."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def failure_rates(hosts: DataFrame, rules: list[str]) -> dict[str, Column]:
    """Each host's estimated failure rate per rule.

    ``hosts`` has a row per host with its documents ``n`` and a column of
    failures per rule. The beta prior has the mean rate of all documents, and its
    strength, counted in documents, follows from how much more the hosts' own
    rates differ than chance explains. Where they don't, every host gets the mean.
    """
    n = F.col("n")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum(n.cast("double") * n).alias("nn"),
                     *[F.sum(r).alias(f"{r}_f") for r in rules], *[F.sum(F.col(r).cast("double") * F.col(r) / n).alias(f"{r}_ff") for r in rules]).first()
    rates = {}
    for r in rules:
        mean = sums[f"{r}_f"] / sums["n"] if sums["n"] else 0.0
        chance = mean * (1 - mean)
        room = chance * (sums["n"] - sums["nn"] / sums["n"] - (sums["hosts"] - 1)) if chance else 0.0
        between = (sums[f"{r}_ff"] - sums["n"] * mean * mean - chance * (sums["hosts"] - 1)) / room if room > 0 else 0.0
        if between <= 0:
            rates[r] = F.lit(mean)
        else:
            strength = max(1 / between - 1, 0.0)
            rates[r] = (F.col(r) + mean * strength) / (n + strength)
    return rates


def apply_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, the ``MEASURES``, ``base_failed`` (a
    document rule failed), ``host_failed`` and ``kept`` (neither failed).

    ``host`` names the column with a document's host. A document without one is
    judged by itself alone. Null and empty texts have no words and fail; repeated
    rows each count and each get their own row.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = pd.DataFrame([measure(t) for t in batch["text"]], columns=MEASURES, dtype="int64")
            yield pd.concat([batch[["doc_id", "host"]].reset_index(drop=True), found], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = documents(docs, host).toDF("doc_id", "text", "host").withColumn("host", F.col("host").cast("string"))
    measured = write_and_read(rows.mapInPandas(read, f"doc_id {id_type}, host string, " + ", ".join(f"{m} long" for m in MEASURES)),
                              new_table_path(docs.sparkSession, "text-measures"))
    rules = host_rules()
    hosts = measured.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(rule.cast("long")).alias(name) for name, rule in rules.items()])
    hosts = write_and_read(hosts, new_table_path(docs.sparkSession, "host-failures"))
    worst = F.greatest(*failure_rates(hosts, list(rules)).values())
    bad = hosts.filter(worst > MOST_FAILING).select(F.col("host").alias("bad_host"))
    bad = F.broadcast(bad) if bad.count() <= BROADCAST_HOSTS else bad
    failed = reduce(or_, document_rules().values())
    return measured.join(bad, F.col("host") == F.col("bad_host"), "left").select(
        "doc_id", *MEASURES, failed.alias("base_failed"), F.col("bad_host").isNotNull().alias("host_failed"),
    ).withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
