"""A quality classifier that learns from heuristics instead of labels.

Simple labellers vote on each text or abstain.  Expectation-maximisation over
all texts estimates how often each labeller is right, from the counts of vote
patterns alone, and gives every pattern a probability of good quality.  These
train a linear scorer over hashed word shapes, which also judges texts on which
the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.hashing import shingle_hashes, text_blocks, word_hashes
from riskbook.session import cut_lineage

SHAPES = 1 << 10
SAMPLE_ROWS = 4000  # texts that the scorer is fitted on
GOOD, BAD, ABSTAIN = 1, 0, 2
FALSE_ALARMS = 0.02  # the most good texts a detector may flag; else a rare defect could pass as its error
# Each of the first labellers knows one defect; the last one votes for ordinary prose.
LABELLERS = ("symbols", "capitals", "cells", "repetition", "sentences", "prose")
# Byte classes: capitals A, other letters a, digits 0; signs and white space stand for themselves.
_SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else ord("0") if 48 <= b <= 57 else b
    for b in range(256))


def votes(texts: list[str]) -> np.ndarray:
    """One column per labeller.  Texts under 20 words get no votes, because a
    share of so few words says little."""
    shaped = [t.encode("utf-8", "replace").translate(_SHAPE) for t in texts]
    words, offsets = word_hashes(texts)
    shingles, bounds = shingle_hashes(words, offsets, 5)
    out = np.full((len(texts), len(LABELLERS)), ABSTAIN, np.int64)
    for i, s in enumerate(shaped):
        n = offsets[i + 1] - offsets[i]
        if n < 20:
            continue
        capitals, small = s.count(b"A"), s.count(b"a")
        signs = len(s) - capitals - small - s.count(b"0") - s.count(b" ") - s.count(b"\n")
        own = shingles[bounds[i] : bounds[i + 1]]
        stops = s.count(b". ") + s.count(b".\n") + s.endswith(b".")
        defects = (  # value, ordinary up to, defect from
            (signs / len(s), 0.06, 0.15),
            (capitals / max(1, capitals + small), 0.15, 0.5),
            (s.count(b" | ") / n, 0.02, 0.2),
            (1 - len(set(own.tolist())) / len(own), 0.1, 0.5),
            (n / (stops + 1), 60, 400),
        )
        out[i, :-1] = [BAD if value >= bad else ABSTAIN for value, _, bad in defects]
        if all(value <= ordinary for value, ordinary, _ in defects):
            out[i, -1] = GOOD
    return out


def label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability of good quality for each vote pattern, by
    expectation-maximisation with labellers that err independently.  It starts
    from taking every vote at its word; abstentions alone have the prior."""
    voted = patterns != ABSTAIN
    chance = np.where((patterns == BAD).any(axis=1), 0.1, np.where(voted.any(axis=1), 0.95, 0.9))
    for _ in range(steps):
        weight = np.stack([(1 - chance) * counts, chance * counts])
        prior = (weight.sum(axis=1) + [1, 9]) / (weight.sum() + 10)
        log = np.log(prior)[:, None] + np.zeros((2, len(patterns)))
        for k in range(patterns.shape[1]):
            for quality in (BAD, GOOD):
                mass = np.array([weight[quality][patterns[:, k] == v].sum() for v in (BAD, GOOD, ABSTAIN)])
                mass += [0.1, 4, 2] if quality == GOOD else [2, 0.1, 4]
                share = mass / mass.sum()
                if quality == GOOD:
                    share[BAD] = min(share[BAD], FALSE_ALARMS)
                log[quality] += np.where(voted[:, k], np.log(share)[patterns[:, k]], 0)
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return chance


def shape_shares(texts: list[str]) -> np.ndarray:
    """Per text the share of its words in each bucket of hashed word shapes."""
    out = np.zeros((len(texts), SHAPES), np.float32)
    for i, text in enumerate(texts):
        hashes, _ = word_hashes([text.encode("utf-8", "replace").translate(_SHAPE)])
        if len(hashes):
            out[i] = np.bincount((hashes % np.uint64(SHAPES)).astype(np.int64), minlength=SHAPES) / len(hashes)
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities of good quality; no words, no evidence against."""
        out = np.empty(len(texts))
        for part in text_blocks(texts):
            hashes, offsets = word_hashes([t.encode("utf-8", "replace").translate(_SHAPE) for t in texts[part]])
            sums = np.concatenate([[0.0], np.cumsum(self.weights[(hashes % np.uint64(SHAPES)).astype(np.int64)])])
            out[part] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -50, 50)))


def fit(texts: list[str], good: np.ndarray, steps: int = 300) -> QualityModel:
    """Logistic regression on the labels' probabilities."""
    shares = shape_shares(texts)
    good = good.astype(np.float32)  # one precision throughout: mixed products would copy the matrix
    weights, bias = np.zeros(SHAPES, np.float32), np.float32(2)
    moment, square = np.zeros(SHAPES + 1), np.zeros(SHAPES + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(shares @ weights + bias, -50, 50))) - good) / np.float32(max(len(texts), 1))
        gradient = np.append(error @ shares + 1e-6 * weights, error.sum())
        moment += 0.1 * (gradient - moment)
        square += 0.01 * (gradient**2 - square)
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - np.float32(move[-1])
    return QualityModel(weights.astype(np.float64), float(bias))


def train(docs: DataFrame, rows: int = SAMPLE_ROWS, text_col: str = "text") -> QualityModel:
    """Estimate the labellers on all of ``docs``, then fit the scorer on
    at most ``rows`` texts, picked by a hash of the text."""
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            found = [votes(texts[part]) @ 3 ** np.arange(len(LABELLERS)) for part in text_blocks(texts)]
            yield pd.Series(np.concatenate(found) if found else np.empty(0, np.int64))

    text = F.coalesce(F.col(text_col), F.lit(""))
    voted = cut_lineage(docs.select(F.pandas_udf(vote, "long")(text_col).alias("pattern"), F.xxhash64(text).alias("key")))
    counted = voted.groupBy("pattern").count().toPandas()  # at most 3 ** 6 rows
    patterns = counted["pattern"].to_numpy(np.int64)[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    chance = dict(zip(counted["pattern"], label_model(patterns, counted["count"].to_numpy(float)), strict=True))
    picked = voted.distinct().orderBy(F.xxhash64("key"), "key").limit(rows)
    sample = docs.select(text.alias("text"), F.xxhash64(text).alias("key")).join(F.broadcast(picked), "key")
    found = sample.dropDuplicates(["key"]).toPandas().sort_values("key")
    return fit(found["text"].tolist(), found["pattern"].map(chance).to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each whole text (null: empty) is good
    in ``score_col``, which replaces a column of that name; all rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.fillna("").tolist()))

    columns = [c for c in docs.columns if c != score_col]
    return docs.select(*columns, F.pandas_udf(score, "double")(text_col).alias(score_col))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with the columns as they are."""
    return score_quality(docs, model, score_col="_quality").where(F.col("_quality") >= threshold).drop("_quality")
