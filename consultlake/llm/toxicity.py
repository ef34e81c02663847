"""Toxic sentences found by multiple-instance learning.

Only whole documents are labelled. A sentence gets a probability from its words and their beginnings, and
a document is toxic if any of its sentences is: 1 - product(1 - p), a noisy-or. Training that product on
document labels shows which sentences carry them, so the model also tells where a text offends.

Length alone doesn't make a text toxic: scores leave out the probability that a sentence has without any
known word, and faint signs add up only within a passage, not over a whole book.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(2, 8)
PASSAGE = 16  # sentences
MAX_KNOWN_WORDS = 200_000  # of a worker's memory of words it has scored


def features(word: str) -> list[str]:
    """A word, and its beginnings marked with a star."""
    return [word, *(word[:n] + "*" for n in PREFIXES if n < len(word))]


@dataclass
class SentenceModel:
    """Weights of words and word beginnings; a sentence's logit is their sum over its distinct features."""

    bias: float = -9.0
    weights: dict[str, float] = field(default_factory=dict)

    def scorer(self):
        """A function from a text to the (logit, sentence) of each sentence with a word."""
        known: dict[str, tuple] = {}

        def found(word: str) -> tuple:
            if len(known) >= MAX_KNOWN_WORDS:
                known.clear()
            known[word] = hits = tuple(f for f in features(word) if f in self.weights)
            return hits

        def logits(text: str | None) -> Iterator[tuple[float, str]]:
            for sentence in SENTENCE_END.split(text or ""):
                words = WORD.findall(sentence.lower())
                if words:
                    hits = set()
                    for w in words:
                        h = known.get(w)
                        if h is None:
                            h = found(w)
                        if h:
                            hits.update(h)
                    yield self.bias + sum(map(self.weights.get, sorted(hits))), sentence
        return logits


def noisy_or(logits: list[float], bias: float) -> float:
    """The largest 1 - product((1 - p) / (1 - base)) of any ``PASSAGE`` sentences in a row; 0 without sentences.

    ``base`` is the probability of a sentence without features, whose logit is ``bias``. Sentences below it count
    as such.
    """
    above = np.maximum(np.logaddexp(0, np.array(logits, dtype=float)) - np.logaddexp(0, bias), 0)
    total = np.concatenate([np.zeros(PASSAGE), np.cumsum(above)])
    return float(-np.expm1(-(total[PASSAGE:] - total[:-PASSAGE]).max())) if logits else 0.0


def fit(texts: list[str | None], labels: list[int], min_documents: int = 6, max_features: int = 4000,
        steps: int = 400, rate: float = 0.1, penalty: float = 2e-4) -> SentenceModel:
    """Fit sentence weights to document labels (1 toxic) by gradient descent on the noisy-or likelihood.

    Features seen in fewer than ``min_documents`` documents are left out, and of the others those stay that
    tell the labels apart best. Without documents of both labels, no sentence scores above the bias.
    """
    y = np.asarray(labels, dtype=bool)
    seen, toxic = Counter(), Counter()
    for text, label in zip(texts, y):
        own = {f for w in set(WORD.findall((text or "").lower())) for f in features(w)}
        seen.update(own)
        if label:
            toxic.update(own)
    if not y.any() or y.all():
        return SentenceModel()
    share = y.mean()
    gain = {f: (toxic[f] - n * share) / np.sqrt(n * share * (1 - share)) for f, n in seen.items() if n >= min_documents}
    chosen = sorted((f for f in gain if gain[f] > 4), key=lambda f: (-gain[f], f))[:max_features]
    del seen, toxic, gain
    place = {f: i for i, f in enumerate(chosen)}

    rows, columns, owner = array("q"), array("q"), array("q")
    for d, text in enumerate(texts):
        for sentence in SENTENCE_END.split(text or ""):
            words = WORD.findall(sentence.lower())
            if words:
                hits = {place[f] for w in words for f in features(w) if f in place}
                rows.extend([len(owner)] * len(hits))
                columns.extend(hits)
                owner.append(d)
    rows, columns, owner = (np.array(x, dtype=np.int64) for x in (rows, columns, owner))
    balance = np.where(y, 0.5 / share, 0.5 / (1 - share)) / len(y)
    theta = np.zeros(len(chosen) + 1)
    theta[-1] = -6.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(rows, theta[columns], len(owner))
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(-np.bincount(owner, np.logaddexp(0, z), len(y)))  # probability of no toxic sentence
        slope = np.where(y, -clean / np.maximum(1 - clean, 1e-9), 1.0) * balance
        per_sentence = slope[owner] * p
        gradient = np.append(np.bincount(columns, per_sentence[rows], len(chosen)) + penalty * np.sign(theta[:-1]),
                             per_sentence.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return SentenceModel(float(theta[-1]), {f: float(w) for f, w in zip(chosen, theta) if abs(w) > 1e-3})


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 6000, max_chars: int = 100_000,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """Fit a model to labelled documents.

    Uses at most ``max_documents`` of them, drawn by a hash of their id, and none of over ``max_chars``
    characters, so the sample fits in the driver however large the tables are. Rows with a null label don't
    count; any label but 0 is toxic.
    """
    ids = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("_toxic")).dropDuplicates([id_col])
    drawn = ids.orderBy(F.xxhash64(F.lit("train"), id_col), id_col).limit(max_documents)
    sample = (docs.where(F.length(text_col) <= max_chars).select(id_col, F.col(text_col).alias("_text"))
              .join(F.broadcast(drawn), id_col).orderBy(id_col).toPandas())
    return fit(sample["_text"].tolist(), [int(x != 0) for x in sample["_toxic"]])


def score(text: Column, model: SentenceModel) -> Column:
    """A struct of ``score`` (0 to 1), ``n_toxic_sentences`` and ``worst_sentence`` of each text.

    A sentence is toxic from a probability of 0.5; ``worst_sentence`` is the first of those with the highest
    one, else null. A null or empty text scores 0.
    """
    @F.pandas_udf("score double, n_toxic_sentences bigint, worst_sentence string")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        logits = model.scorer()
        for texts in batches:
            rows = []
            for text in texts:
                found = list(logits(text))
                z, sentence = max(found, key=lambda pair: pair[0], default=(-1.0, None))
                rows.append((noisy_or([x for x, _ in found], model.bias), sum(x >= 0 for x, _ in found), sentence if z >= 0 else None))
            yield pd.DataFrame(rows, columns=["score", "n_toxic_sentences", "worst_sentence"])

    return scored(text)


def score_documents(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the fields of :func:`score`. Repeated rows stay; other columns are ignored."""
    return docs.select(F.col(id_col), score(F.col(text_col), model).alias("_score")).select(id_col, "_score.*")
