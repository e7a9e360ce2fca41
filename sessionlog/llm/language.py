"""The language of each word in a text, by a linear-chain conditional random field, and so of the text.

A word's features are its character n-grams (those at its ends are its affixes) and, as a lexicon, the word itself.
Learned transitions say how likely the language changes from one word to the next. The forward-backward
algorithm gives each word's probabilities in the light of all others in its line of words, so a foreign name does not
count as a change of language, and a quoted sentence does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlog.llm.grams import BUCKETS, SIZES, Words, cut_long, slices

#: Words of a text that form one chain.
LINE = 64
UNKNOWN = "und"


def forward_backward(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label at each place (line, place, label), and expected label changes (label, label).

    `scores` are the labels' scores at each place, `moves` those of a change from label to label; `real` marks the places
    in use, which come first in each line.
    """
    lines, places, labels = scores.shape
    here = np.exp(scores - scores.max(axis=2, keepdims=True))
    here[~real] = 1.0
    step = np.exp(moves)
    ahead, behind = np.empty_like(here), np.ones_like(here)
    ahead[:, 0] = here[:, 0] / here[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        now = (ahead[:, t - 1] @ step) * here[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    changes = np.zeros((labels, labels))
    for t in range(places - 2, -1, -1):
        later = here[:, t + 1] * behind[:, t + 1]
        now = later @ step.T
        now = np.where(real[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
        both = ahead[:, t, :, None] * step * later[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        changes += both[real[:, t + 1]].sum(axis=0)
        behind[:, t] = now
    chance = ahead * behind
    return chance / chance.sum(axis=2, keepdims=True), changes


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Line and place of each word; a line holds up to `LINE` words of one text."""
    sizes = np.diff(words.first)
    within = np.arange(sizes.sum()) - np.repeat(words.first[:-1], sizes)
    lines = -(-sizes // LINE)
    return np.repeat(np.cumsum(lines) - lines, sizes) + within // LINE, within % LINE


def lexicon_ids(words: Words) -> np.ndarray:
    """The bucket of each whole word, by a sum over its letters weighted by their places."""
    letters = (words.data.astype(np.uint64) + np.uint64(1)) ** np.uint64(5) * np.uint64(0x9E3779B97F4A7C15)
    zero = np.zeros(1, dtype=np.uint64)
    plain = np.concatenate([zero, np.cumsum(letters, dtype=np.uint64)])
    placed = np.concatenate([zero, np.cumsum(letters * np.arange(len(letters), dtype=np.uint64), dtype=np.uint64)])
    a, b = words.starts, words.ends
    total = placed[b] - placed[a] - (a.astype(np.uint64) - np.uint64(1)) * (plain[b] - plain[a])
    return ((total * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - 17)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """weights[language, feature table, bucket]: a table for each n-gram size and one for whole words."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language with most of each text's words, in probability, and its share of them."""
        pieces, owner = cut_long(texts)
        held = np.zeros((len(texts), len(self.languages)))
        for part in slices(pieces):
            words = Words(pieces[part])
            line, place = _lines(words)
            if len(line):
                lexicon = lexicon_ids(words)
                scores = np.stack([words.scores(w[:-1]) + w[-1][lexicon] for w in self.weights], axis=1)
                grid, real = np.zeros((line[-1] + 1, LINE, len(self.languages))), np.zeros((line[-1] + 1, LINE), dtype=bool)
                grid[line, place], real[line, place] = scores, True
                np.add.at(held, owner[part], words.total(forward_backward(grid, self.moves, real)[0][line, place]))
        total = held.sum(axis=1)
        some = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        names = [self.languages[best] if s else UNKNOWN for best, s in zip(held.argmax(axis=1), some, strict=True)]
        return names, np.clip(np.where(some & (total > 0), held.max(axis=1) / np.maximum(total, 1e-12), 0.0), 0, 1)


def fit_language(texts: list[str | None], langs: list[str], steps: int = 30, rate: float = 0.1, mixed: float = 0.3) -> LanguageModel:
    """Train on texts of known language by the field's likelihood, with full-batch Adam.

    Code-switched text is made from them: a share `mixed` of the lines goes on, from a random word, with the rest of a line
    of another text. Each word of a line is labelled with its own text's language.
    """
    languages = sorted(set(langs))
    words = Words(texts)
    line, place = _lines(words)
    label = np.repeat([languages.index(x) for x in langs], np.diff(words.first))
    count = line[-1] + 1 if len(line) else 0
    grid = np.full((count, LINE), -1, dtype=np.int64)
    grid[line, place] = np.arange(len(line))
    random = np.random.Generator(np.random.PCG64(3))
    other, cut = grid[random.permutation(count)], random.integers(1, LINE, count)
    switch = (random.random(count) < mixed)[:, None] & (np.arange(LINE) >= cut[:, None]) & (grid >= 0) & (other >= 0)
    grid = np.where(switch, other, grid)
    real = grid >= 0
    used = grid[real]
    target = np.zeros((*grid.shape, len(languages)))
    target[real, label[used]] = 1
    both = real[:, 1:]
    seen = np.einsum("ltj,ltk->jk", target[:, :-1][both][None], target[:, 1:][both][None])

    word, feature = words.features()
    size = BUCKETS * (len(SIZES) + 1)
    word = np.concatenate([word, np.arange(len(label))])
    feature = np.concatenate([feature, lexicon_ids(words) + BUCKETS * len(SIZES)])
    kept, feature = np.unique(feature, return_inverse=True)
    weights, moves = np.zeros((len(languages), len(kept))), np.zeros((len(languages),) * 2)
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in (weights, moves)]
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(word, weights=w[feature], minlength=len(label)) for w in weights], axis=1)
        chance, changes = forward_backward(np.where(real[..., None], scores[grid], 0.0), moves, real)
        wrong = (chance - target)[real]
        by_word = [np.bincount(used, weights=w, minlength=len(label)) for w in wrong.T]
        slopes = np.stack([np.bincount(feature, weights=w[word], minlength=len(kept)) for w in by_word]), changes - seen
        for value, slope, moment in zip((weights, moves), slopes, moments, strict=True):
            slope = slope / max(len(used), 1) + 1e-6 * value
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope**2 - moment[1])
            value -= rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-5)
    table = np.zeros((len(languages), size), dtype=np.float32)
    table[:, kept] = weights
    return LanguageModel(languages, table.reshape(len(languages), len(SIZES) + 1, BUCKETS), moves)


def train_language(labelled: DataFrame, rows_each: int = 100) -> LanguageModel | None:
    """Train from `text` and `lang` of at most `rows_each` different texts of each language, drawn by a hash of the text.

    Rows without text or language are ignored; None if there are none.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text", F.lit(5)).alias("draw"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    # Copies of a text would crowd out others, so hashes are drawn first, each once.
    drawn = rows.select("lang", "draw").distinct().withColumn("rank", rank).where(F.col("rank") <= rows_each).drop("rank")
    rows = rows.join(F.broadcast(drawn), ["lang", "draw"]).dropDuplicates(["lang", "draw"]).select("text", "lang").orderBy("lang", "text").toPandas()
    return None if rows.empty else fit_language(rows["text"].tolist(), rows["lang"].tolist())


def language_of(docs: DataFrame, model: LanguageModel | None, text: Column) -> Column:
    """Column of `lang_pred` and `score` for a text column; `und` and 0 for null, for no letters, and without a model."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, shares = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": shares})

    return predict(text)
