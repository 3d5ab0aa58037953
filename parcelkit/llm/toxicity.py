"""Toxic text by weak supervision.

Many small voters (word lists and patterns) say toxic, clean or nothing about
a document. A generative model estimates from their agreement how accurate
each voter is and which voters repeat one another, and turns the votes into a
probability. A linear classifier over all words then learns from these
probabilities, so that it also knows words that are in no list.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.ftrl import FtrlClassifier, softmax
from parcelkit.llm.text import documents, held_out, labelled_sample, without

# Insults and abuse by kind. Every list is a voter.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile halfwit dimwit retard retarded brainless",
    "worth": "worthless pathetic useless loser losers failure nobody pitiful",
    "filth": "scum scumbag trash garbage filth filthy vermin parasite disgusting revolting vile",
    "ridicule": "clown clowns buffoon joke laughable freak weirdo creep",
    "swearing": "fuck fucking fucker shit shitty bullshit asshole bastard bitch crap damn piss prick dick cunt whore slut",
    "threat": "kill murder die hang shoot rape destroy strangle",
    "german": "idiot idioten dumm dummkopf trottel arschloch scheisse scheiße abschaum versager wertlos widerlich hurensohn schlampe",
    "french": "idiote imbécile stupide connard connasse salope merde pathétique ordure minable crétin débile dégoûtant",
    "spanish": "idiota imbécil estúpido estúpida basura escoria inútil perdedor patético asqueroso mierda puta cabrón gilipollas",
}
COURTESY = frozenset("please thanks thank sorry welcome danke bitte merci pardon gracias perdón".split())
# Words that name violence or contempt in ordinary prose too; alone they don't count as a hit.
AMBIGUOUS = frozenset("kill die hang shoot destroy failure nobody joke dick murder damn crap freak creep useless vile".split())
WORDS_OF = {name: frozenset(words.split()) for name, words in LEXICONS.items()}
ABUSE = frozenset().union(*WORDS_OF.values()) - AMBIGUOUS
ADDRESS = re.compile(r"\b(?:you|he|she|they|u)(?:\s+(?:are|is|r)|'re|'s)\s+(?:such\s+)?(?:an?\s+)?(\w+)|\b(?:shut up|go to hell|screw you)\b")
VOTERS = [*LEXICONS, "any", "several", "dense", "address", "no_abuse", "courtesy"]
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”¿¡…"
FEATURES = 1 << 18


def distinct_words(text: str | None) -> set[str]:
    """The different words of a text in lower case, without punctuation around them."""
    words = {w.strip(PUNCTUATION) for w in set((text or "").lower().split())}
    words.discard("")
    return words


def votes(text: str | None, words: set[str]) -> list[int]:
    """1 (toxic), -1 (clean) or 0 (no opinion) of every voter."""
    hits = len(ABUSE & words)
    out = [int(bool(listed & words)) for listed in WORDS_OF.values()]
    addressed = False
    if hits or "shut" in words or "hell" in words or "screw" in words:
        addressed = any(not m[1] or m[1] in ABUSE for m in ADDRESS.finditer((text or "").lower()))
    out += [int(hits > 0), int(hits > 1), int(hits * 50 > len(words)), int(addressed), -int(hits == 0), -int(hits == 0 and bool(COURTESY & words))]
    return out


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.1, steps: int = 50) -> dict[str, np.ndarray]:
    """Accuracies and correlations of the voters, from how often each pattern of votes occurs.

    Expectation-maximisation of a two-class model: per class and voter the
    rates of the three votes. What remains correlated between two voters
    within the classes is repetition; a voter's evidence is divided by one plus
    the sum of its correlations with the others.
    """
    votes_by = np.stack([(patterns == v) for v in (-1, 0, 1)], axis=2).astype(float)
    discount = np.ones(patterns.shape[1])
    # Start: voters are right more often than not.
    lean = patterns.sum(axis=1)
    posterior = np.where(lean > 0, 0.9, 0.1 * prior)
    for _ in range(steps):
        rates = []
        for p in (1 - posterior, posterior):
            weight = counts * p
            rates.append((np.einsum("n,nvk->vk", weight, votes_by) + 0.1) / (weight.sum() + 0.3))
        share = np.clip((counts * posterior).sum() / max(counts.sum(), 1e-9), 1e-4, 0.5)
        evidence = np.einsum("nvk,vk->nv", votes_by, np.log(rates[1]) - np.log(rates[0]))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + (evidence / discount).sum(axis=1), -30, 30)))
        centred = []
        for p, r in ((1 - posterior, rates[0]), (posterior, rates[1])):
            centred.append((patterns - (r[:, 2] - r[:, 0])) * np.sqrt(counts * p)[:, None])
        residual = np.concatenate(centred)
        covariance = residual.T @ residual
        scale = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        correlation = np.clip(covariance / np.outer(scale, scale), 0, 1)
        discount = 0.5 * discount + 0.5 * np.maximum(correlation.sum(axis=1), 1)
    return {"log_rates": np.log(rates[1]) - np.log(rates[0]), "discount": discount, "share": np.array(share), "correlation": correlation}


def posterior(pattern: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Probability that documents with these votes are toxic."""
    evidence = model["log_rates"][np.arange(pattern.shape[-1]), np.asarray(pattern) + 1] / model["discount"]
    odds = np.log(model["share"] / (1 - model["share"])) + evidence.sum(axis=-1)
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def features(words: set[str]) -> np.ndarray:
    """Hashed distinct words, and one last feature for any known abuse."""
    index = {zlib.crc32(w.encode("utf-8", "replace")) % FEATURES for w in words}
    if ABUSE & words:
        index.add(FEATURES)
    return np.fromiter(index, np.int64, len(index))


def _votes(texts: pd.Series) -> pd.Series:
    return pd.Series([votes(t, distinct_words(t)) for t in texts], dtype=object)


def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([np.sort(features(distinct_words(t))).astype(np.int32).tobytes() for t in texts], dtype=object)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, folds: int = 4, fold: int = 2) -> dict:
    """Fits the label model on the votes over every training document, then the
    classifier on the posterior labels of at most ``sample_rows`` of them.

    ``labels.toxic`` of the sample only sets the scale and offset of the score.
    """
    vote, hashed = F.pandas_udf(_votes, "array<tinyint>"), F.pandas_udf(_features, "binary")
    train = documents(docs).filter(~held_out(F.col("doc_id"), folds, fold))
    seen = train.groupBy(vote("text").alias("votes")).count().collect()
    patterns = np.array([r["votes"] for r in seen], dtype=int).reshape(len(seen), len(VOTERS))
    label_model = fit_label_model(patterns, np.array([r["count"] for r in seen], dtype=float))
    sample = labelled_sample(docs, labels, "toxic", sample_rows, folds, fold)
    rows = sample.select("doc_id", "label", vote("text").alias("votes"), hashed("text").alias("x")).collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.label, bytes(r.x)))
    model = FtrlClassifier(FEATURES + 1, 2, alpha=0.2, l1=3.0, l2=1.0)
    data = [(np.frombuffer(r.x, np.int32).astype(np.int64), float(posterior(np.array(r.votes), label_model)), r.label) for r in rows]
    for _ in range(3):
        for x, p, _ in data:
            model.learn(x, np.ones(len(x)), np.array([1 - p, p]))
    weights, bias = model.weights()
    margin, offset = weights[:, 1] - weights[:, 0], float(bias[1] - bias[0])
    slope, shift = _fit_scale(np.array([margin[x].sum() + offset for x, _, _ in data]), np.array([float(y > 0) for _, _, y in data]))
    used = np.flatnonzero(margin)
    return {"index": used, "margin": margin[used] * slope, "offset": offset * slope + shift, "label_model": label_model}


def _fit_scale(margin: np.ndarray, label: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and shift that make the labels most likely, with a mild pull to 1 and 0."""
    if label.min(initial=1) == label.max(initial=0):
        return 1.0, 0.0
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = softmax(np.stack([np.zeros(len(x)), x @ w], axis=1))[:, 1]
        gradient = x.T @ (p - label) + (w - [1.0, 0.0])
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2), gradient)
    return (float(w[0]), float(w[1])) if np.isfinite(w).all() and w[0] > 0 else (1.0, 0.0)


def score(docs: DataFrame, model: dict, threshold: float = 0.3, folds: int = 4, fold: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (probability of
    toxic text) and ``predicted``. Only the whole text is read; null counts as
    empty, and repeated rows each get their own row."""
    used, margins = model["index"], model["margin"]

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        margin = np.zeros(FEATURES + 1)
        margin[used] = margins
        odds = np.array([margin[features(distinct_words(t))].sum() for t in texts], dtype=float) + model["offset"]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    scored = documents(docs).select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), probability("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score stays under the threshold, with all their columns."""
    return without(docs, score(docs, fit(docs, labels), threshold).filter("predicted = 1").select("doc_id"))
