"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Exact patterns find the well-formed ones. A skip-chain conditional random field
then looks at every other token with a digit or an at sign: neighbours form a
chain, and tokens that repeat or resemble each other anywhere in the document
are linked too, so that "+1 (555) 123-4567" also marks a later "5551234567".
Loopy belief propagation settles the labels of a document together.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.ftrl import FtrlClassifier
from parcelkit.llm.text import documents

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and the look-behind find the same matches as plain ones, in linear time. A
# pattern that begins with a digit lets the search skip all other characters at once.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# From a token's first digit or at sign to its end.
MARKED = re.compile(r"[0-9@]\S*")
EDGE = ".,;:!?\"'()[]{}<>"
FEATURES = 1 << 14
# How much a token's own look can speak against a label (log scale); less than what a repetition says for it.
AGAINST = 2.0

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the well-formed items, by kind and start. Per
    kind, matches are leftmost and don't overlap; one that fails its check is
    dropped."""
    out: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            done = m.end()
            out.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split("."))):
            out.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        out += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def tokens(text: str, found: list[Span]) -> list[tuple[int, int, int]]:
    """The nodes of a document as ``(start, end, label)`` in text order: the
    found spans, and every other token with a digit or at sign (label -1)."""
    taken = sorted({(s, e, k) for k, s, e in found})
    nodes, i, reach = [], 0, 0
    for m in MARKED.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= start:
            token = text[start:end]
            start, end = start + len(token) - len(token.lstrip(EDGE)), start + len(token.rstrip(EDGE))
            if start < end:
                nodes.append((start, end, -1))
    return sorted(nodes + taken)


def likeness_key(token: str) -> str:
    """Equal for tokens that repeat or resemble each other: the name before the
    at sign, the last seven digits of a long number, else the token itself."""
    if "@" in token:
        return "@" + token.split("@")[0].lower()
    digits = _digits(token)
    return "#" + digits[-7:] if len(digits) >= 7 and len(digits) * 2 > len(token) else token.lower()


def token_features(text: str, start: int, end: int) -> np.ndarray:
    """Hashed features of a token's form and of the words beside it."""
    token = text[start:end][:64]
    shape = re.sub(r"(.)\1+", r"\1+", re.sub("[^\\W\\d_]", "a", re.sub("[0-9]", "9", token)))
    digits = _digits(text[start:end])
    before, after = text[max(0, start - 24):start].lower().split(), text[end:end + 24].lower().split()
    named = ["s" + shape, f"n{min(len(digits), 24)}", f"l{13 <= len(digits) <= 19 and luhn(digits)}",
             "b" + (before[-1].strip(EDGE) if before else ""), "a" + (after[0].strip(EDGE) if after else "")]
    return np.array([zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in named], np.int64)


def texts_to_learn_from(docs: DataFrame, most: int) -> DataFrame:
    """The texts of at most ``most`` ids that have a digit or at sign.

    Only ids are ranked; their texts stay where they are. The chosen texts are not
    searched for digits again: one without them, under a repeated id, has no tokens.
    """
    texts = documents(docs).filter(F.col("text").isNotNull())
    ids = texts.filter(F.col("text").rlike("[0-9@]")).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
    return texts.join(F.broadcast(ids), "doc_id").select("text")


def fit(docs: DataFrame, sample_documents: int = 20_000, sample_tokens: int = 30_000) -> dict[str, np.ndarray]:
    """Learns how the four kinds and other tokens look, from the pattern matches
    in a bounded sample of documents with digits or at signs."""
    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(token_features(t, s, e).tolist(), OTHER if k < 0 else k) for t in batch["text"] for s, e, k in tokens(t, pattern_spans(t))]
            yield pd.DataFrame(rows, columns=["x", "label"])

    rows = texts_to_learn_from(docs, sample_documents).mapInPandas(examples, "x array<long>, label int").orderBy(F.xxhash64("x", "label")).limit(sample_tokens).collect()
    model = FtrlClassifier(FEATURES, OTHER + 1, alpha=0.3, l1=0.5, l2=1.0)
    for x, label in rows:
        model.learn(np.unique(x), np.ones(len(set(x))), np.eye(OTHER + 1)[label])
    weights, bias = model.weights()
    return {"weights": weights, "bias": bias}


def propagate(unary: np.ndarray, edges: np.ndarray, same: np.ndarray, sweeps: int = 50, tolerance: float = 1e-4) -> np.ndarray:
    """Label probabilities of every node by loopy belief propagation.

    ``unary`` holds log potentials (nodes by labels). ``same`` is, per edge, the
    log of how much more likely equal labels are than different ones. Messages
    are damped by half; sweeps end when none changes by more than ``tolerance``.
    """
    sender, receiver = np.concatenate([edges, edges[:, ::-1]]).reshape(-1, 2).T
    back = np.roll(np.arange(len(sender)), len(edges))
    factor = np.expm1(np.concatenate([same, same]))[:, None]
    message = np.full((len(sender), unary.shape[1]), 1 / unary.shape[1])

    def beliefs() -> np.ndarray:
        total = unary.copy()
        np.add.at(total, receiver, np.log(message))
        return total

    for _ in range(sweeps if len(edges) else 0):
        out = beliefs()[sender] - np.log(message[back])
        p = np.exp(out - out.max(axis=1, keepdims=True))
        new = p.sum(axis=1, keepdims=True) + factor * p
        new = 0.5 * message + 0.5 * new / new.sum(axis=1, keepdims=True)
        change, message = np.abs(new - message).max(), new
        if change < tolerance:
            break
    total = beliefs()
    p = np.exp(total - total.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def consistent_spans(texts: list[str], found: list[list[Span]], model: dict[str, np.ndarray], sure: float = 0.9,
                     repeated: float = 5.0, beside: float = 0.2) -> list[list[Span]]:
    """What the random field adds to the pattern matches of each text.

    All texts of a batch are one graph without links between texts. A repeated
    token is linked to its previous occurrence and to one pattern match that it
    repeats: the last before it, else the first after it. The label of a match is
    certain, so each repeat gets its word however many there are, and links still
    grow with the tokens.
    """
    places, unary, edges, same = [], [], [], []
    for d, text in enumerate(texts):
        nodes, last = tokens(text, found[d]), {}
        if all(k >= 0 for _, _, k in nodes):
            continue
        first = len(places)
        keys = [likeness_key(text[start:end]) for start, end, _ in nodes]
        match = {key: first + j for j, key in reversed(list(enumerate(keys))) if nodes[j][2] >= 0}
        for j, (start, end, kind) in enumerate(nodes):
            here = len(places)
            places.append((d, start, end, kind))
            if kind >= 0:
                unary.append(np.where(np.arange(OTHER + 1) == kind, 0.0, -np.inf))
            else:
                scores = model["weights"][np.unique(token_features(text, start, end))].sum(axis=0) + model["bias"]
                unary.append(np.maximum(scores - scores.max(), -AGAINST))
            if j:
                edges.append((here - 1, here))
                same.append(beside)
            key = keys[j]
            if kind >= 0:
                match[key] = here
            for other in {last.get(key, here), match.get(key, here)} - {here}:
                edges.append((other, here))
                same.append(repeated)
            last[key] = here
    added: list[list[Span]] = [[] for _ in texts]
    if places:
        p = propagate(np.array(unary), np.array(edges, np.int64).reshape(-1, 2), np.array(same))
        for (d, start, end, kind), row in zip(places, p):
            if kind < 0 and row[:OTHER].max() >= sure:
                added[d].append((int(row[:OTHER].argmax()), start, end))
    return added


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_private_data(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """One row per document with its personal data.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    pattern matches; ``base_sha256`` of their list; and ``spans``, that list
    with what the random field adds, as ``kind:start:end`` in code points, end
    exclusive. Whole texts are read, null as empty; repeated rows each get
    their own row.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            found = [pattern_spans(t) for t in texts]
            more = consistent_spans(texts, found, model)
            out = {"doc_id": batch["doc_id"]}
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"] = [sum(s[0] == k for s in spans) for spans in found]
            out["base_sha256"] = [hashlib.sha256(_written(spans).encode()).hexdigest() for spans in found]
            out["spans"] = [_written(a + b) for a, b in zip(found, more)]
            yield pd.DataFrame(out)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents(docs).mapInPandas(find, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")
