"""The text operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents``,
``labels`` and ``benchmark`` as Parquet files or folders. Jobs that need a
vocabulary take it from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm import (
    decontamination, fingerprints, host_rules, language_id, lattice_model, lines, near_duplicates, private_data, quality, subwords, token_alignment, toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text."""
    docs = _table(spark, folder, "documents")
    return quality.score(docs, quality.fit(docs, _table(spark, folder, "labels")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = _table(spark, folder, "documents")
    return toxicity.score(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and its group of near-duplicates."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, predicted from its text."""
    docs = _table(spark, folder, "documents")
    return language_id.identify(docs, language_id.fit(docs))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under the lattice model and under plain word frequencies."""
    return lattice_model.score(_table(spark, folder, "documents"), _vocabulary())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, and which."""
    return decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's e-mail and IP addresses, card and phone numbers."""
    docs = _table(spark, folder, "documents")
    return private_data.find_private_data(docs, private_data.fit(docs))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's syncmer fingerprint, beside an edited copy's and the next document's."""
    return fingerprints.fingerprint_documents(_table(spark, folder, "documents"))


def subword_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword pieces, and the text they give back."""
    return subwords.encode_and_decode(_table(spark, folder, "documents"), _vocabulary())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return lines.remove_repeated_lines(_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's groups and links of two tokenizers' tokens, with a digest of the groups."""
    byte_vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    aligned = token_alignment.align_tokenizers(_table(spark, folder, "documents"), byte_vocabulary, _vocabulary())
    return aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")


def documents_by_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures, and whether it and its host pass the quality rules."""
    return host_rules.apply_rules(_table(spark, folder, "documents"))
