"""Toxicity scores from subword embeddings.

A text is the bag of the character n-grams of its words. Each n-gram has a learned vector; the
vectors' average goes through a linear softmax with the classes clean and toxic. Vectors and softmax
are trained together, so a misspelling never seen before still shares most of its vectors with the
word it stands for. As everything after the average is linear, a trained model scores with one number
for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlog.llm.grams import BUCKETS, SIZES, Words, cut_long, slices

#: The average is multiplied by this before the softmax: a few toxic words among hundreds must count.
GAIN = 100.0


@dataclass(frozen=True)
class ToxicityModel:
    """weights[size index, bucket] is what an n-gram adds to the toxic class; bias is the prior."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the toxic class for each text; a text without words gets the prior's."""
        pieces, owner = cut_long(texts)
        held, grams = np.zeros(len(texts)), np.zeros(len(texts))
        for part in slices(pieces):
            words = Words(pieces[part])
            np.add.at(held, owner[part], words.total(words.scores(self.weights)))
            np.add.at(grams, owner[part], words.total(sum(words.counts(size) for size in SIZES)))
        return 1 / (1 + np.exp(-np.clip(held / np.maximum(grams, 1) * GAIN + self.bias, -50, 50)))


def fit_toxicity(texts: list[str | None], toxic: np.ndarray, dim: int = 4, steps: int = 100, rate: float = 0.03, least_texts: int = 3, least_z: float = 4.0, decay: float = 1e-5) -> ToxicityModel:
    """Train on labelled texts by full-batch Adam.

    Only n-grams of at least `least_texts` texts whose share of toxic texts departs from the average by
    `least_z` standard errors get a vector; without this the model learns its training texts by heart.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    size = len(SIZES) * BUCKETS

    def bags() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's n-grams with their shares, a part of the texts at a time: all of them would fill the memory."""
        for part in slices(texts, most_chars=500_000):
            words = Words(texts[part])
            word, feature = words.features()
            doc = np.searchsorted(words.first, word, side="right") - 1
            pair, count = np.unique(doc * size + feature, return_counts=True)
            doc = pair // size
            yield doc + part.start, pair % size, (GAIN * count / np.bincount(doc, weights=count)[doc]).astype(np.float32)

    held, held_toxic = np.zeros(size), np.zeros(size)
    for doc, gram, _ in bags():
        held += np.bincount(gram, minlength=size)
        held_toxic += np.bincount(gram, weights=toxic[doc], minlength=size)
    prior = toxic.mean()
    spread = np.sqrt(np.maximum(held * prior * (1 - prior) * (1 - held / len(texts)), 1e-9))
    z = (held_toxic - held * prior) / spread
    telling = (held >= least_texts) & (np.abs(z) > least_z)
    used = np.flatnonzero(telling)
    kept = [(doc[telling[gram]], np.searchsorted(used, gram[telling[gram]]), share[telling[gram]]) for doc, gram, share in bags()]
    doc, gram, share = (np.concatenate(column) for column in zip(*kept, strict=True))

    random = np.random.Generator(np.random.PCG64(1))
    values = {
        "vectors": random.normal(0, 0.01, (len(used), dim)),
        "softmax": random.normal(0, 1 / np.sqrt(dim), (dim, 2)),
        "bias": np.log((np.bincount(toxic, minlength=2) + 1) / (len(toxic) + 2)),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    target = np.eye(2)[toxic]
    for step in range(1, steps + 1):
        mean = np.stack([np.bincount(doc, weights=share * values["vectors"][gram, d], minlength=len(texts)) for d in range(dim)], axis=1)
        logits = mean @ values["softmax"] + values["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong = (odds / odds.sum(axis=1, keepdims=True) - target) / len(texts)
        back = wrong @ values["softmax"].T
        by_gram = [np.bincount(gram, weights=share * back[doc, d], minlength=len(used)) for d in range(dim)]
        slopes = {
            "vectors": np.stack(by_gram, axis=1) + decay * values["vectors"],
            "softmax": mean.T @ wrong + decay * values["softmax"],
            "bias": wrong.sum(axis=0),
        }
        for k, slope in slopes.items():
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            values[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(size, dtype=np.float32)
    weights[used] = values["vectors"] @ (values["softmax"][:, 1] - values["softmax"][:, 0])
    return ToxicityModel(weights.reshape(len(SIZES), BUCKETS), float(values["bias"][1] - values["bias"][0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> ToxicityModel:
    """Train from the texts of at most `max_rows` labelled documents with different texts, drawn by a hash of the text.

    `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1; rows with any other value are ignored). Only hashes and
    ids are joined and sorted; texts leave their task only once they are drawn. Without any labelled text every text scores one half.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text", F.lit(11)).alias("draw"))
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Copies of a text would crowd out others, so each hash is drawn once.
    drawn = texts.select("doc_id", "draw").join(known, "doc_id").groupBy("draw", "toxic").agg(F.min("doc_id").alias("doc_id"))
    drawn = drawn.orderBy("draw", "toxic").limit(max_rows)
    rows = texts.join(F.broadcast(drawn), ["doc_id", "draw"]).dropDuplicates(["draw", "toxic"]).toPandas().sort_values(["draw", "toxic"])
    if rows.empty:
        return ToxicityModel(np.zeros((len(SIZES), BUCKETS), dtype=np.float32), 0.0)
    return fit_toxicity(rows["text"].tolist(), rows["toxic"].to_numpy())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score column for a text column; whole texts, null read as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)
