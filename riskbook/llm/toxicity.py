"""A toxicity classifier over subword-bag embeddings.

A word is the mean of the vectors of its character n-grams, a passage the mean
of its words, and a linear softmax turns that into two classes.  Vectors and
softmax are trained together.  An unseen misspelling or inflection shares most
n-grams with words seen in training.  A text is as toxic as its worst passage,
so a few words count in a long text as they do in a short one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.hashing import mix, text_blocks

BUCKETS = 1 << 20
DIMENSIONS = 8
PASSAGE = 8  # words
SAMPLE_ROWS = 4000  # labelled texts that a model is fitted on, half of either class
CACHED_WORDS = 100_000  # about 20 MB
_WORDS = re.compile(r"[^\W\d_]+")


def ngrams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, word) of all n-grams of n characters, for n from 3 to 5, with
    the words' ends marked."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    gram = codes
    for n in range(2, 6):
        gram = gram[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :]
        if n > 2:
            whole = np.flatnonzero(word[: len(gram)] == word[n - 1 :])
            yield (mix(gram[whole]) % np.uint64(BUCKETS)).astype(np.int64), word[whole]


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words' n-grams, word by word, and where each begins."""
    found, counts = [], []
    for first in range(0, len(words), 1 << 14):  # in parts, to keep the working memory small
        some = words[first : first + (1 << 14)]
        buckets, owners = map(np.concatenate, zip(*ngrams(some), strict=True))
        found.append(buckets[np.argsort(owners, kind="stable")].astype(np.int32))
        counts.append(np.bincount(owners, minlength=len(some)))
    ends = np.cumsum(np.concatenate(counts))
    return np.concatenate(found), np.concatenate([[0], ends[:-1]])


def worst_passages(values: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the start, end and mean of the run of ``size`` words (or all
    words, if fewer) with the highest mean; texts without words have 0."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    n = np.diff(offsets)
    length = np.minimum(n, size)
    runs = np.where(n > 0, n - length + 1, 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(first[-1]) - np.repeat(first[:-1] - offsets[:-1], runs)
    mean = (sums[start + np.repeat(length, runs)] - sums[start]) / np.repeat(length, runs)
    best_start, best = offsets[:-1].copy(), np.zeros(len(n))
    some = np.flatnonzero(runs)
    if len(some):
        best[some] = np.maximum.reduceat(mean, first[:-1][some])
        hit = np.flatnonzero(mean == np.repeat(best, runs))
        text = np.searchsorted(first, hit, "right") - 1
        best_start[text[::-1]] = start[hit[::-1]]
    return best_start, best_start + length, best


@dataclass
class ToxicityModel:
    """The trained model, folded into one weight per subword bucket."""

    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.known: dict[str, float] = {}

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities from 0 to 1; a text without words has that of no evidence."""
        out = np.empty(len(texts))
        for part in text_blocks(texts):
            words = [_WORDS.findall(t.lower()) for t in texts[part]]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            if new := list(set().union(*words).difference(self.known)):
                sums, counts = np.zeros(len(new)), np.zeros(len(new))
                for buckets, word in ngrams(new):
                    sums += np.bincount(word, self.weights[buckets], len(new))
                    counts += np.bincount(word, minlength=len(new))
                self.known.update(zip(new, (sums / counts).tolist(), strict=True))
            offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
            get = self.known.__getitem__
            values = np.fromiter((v for w in words for v in map(get, w)), np.float64, offsets[-1])
            out[part] = worst_passages(values, offsets, PASSAGE)[2]
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -50, 50)))


def fit(texts: list[str], toxic: np.ndarray, epochs: int = 60, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by Adam.  The first steps take whole
    texts as passages, the later ones each text's worst passage.  The term added
    to the step's divisor keeps n-grams that few texts have near zero."""
    vocabulary: dict[str, int] = {}
    flat, sizes = array("i"), []
    for text in texts:
        own = _WORDS.findall(text.lower())
        flat.extend([vocabulary.setdefault(w, len(vocabulary)) for w in own])
        sizes.append(len(own))
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    if not vocabulary or share in (0.0, 1.0):  # nothing to tell apart
        return ToxicityModel(np.zeros(BUCKETS), 5.0 if share == 1 else -5.0)
    flat = np.frombuffer(flat, np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    ids, starts = subwords(list(vocabulary))
    n_words = len(vocabulary)
    del vocabulary
    counts = np.diff(np.append(starts, len(ids)))
    present = np.zeros(BUCKETS, bool)
    present[ids] = True
    used = np.flatnonzero(present)
    ids = (np.cumsum(present, dtype=np.int32) - 1)[ids]
    draws = np.random.default_rng(seed)
    vectors = draws.normal(0, 0.01, (len(used), DIMENSIONS)).astype(np.float32)
    softmax = draws.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0.5, -0.5], np.float32)  # fixed: without evidence a text scores 0.27
    parameters = [vectors, softmax]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / len(texts)
    for epoch in range(1, epochs + 1):
        # The two classes' errors cancel out, so a passage pulls all its n-grams along one
        # direction: one number per n-gram gives its logit, and one its gradient.
        direction = softmax[:, 1] - softmax[:, 0]
        logits = np.add.reduceat((vectors @ direction)[ids], starts) / counts
        size = PASSAGE if epoch > epochs // 4 else 1 << 40
        begin, end, mean = worst_passages(logits[flat].astype(np.float64), offsets, size)
        length = end - begin
        places = np.arange(length.sum()) - np.repeat(np.cumsum(length) - end, length)
        error = (1 / (1 + np.exp(-np.clip(mean + bias[1] - bias[0], -50, 50))) - toxic) * weight
        to_word = np.bincount(flat[places], np.repeat(error / np.maximum(length, 1), length), n_words) / counts
        pull = np.bincount(ids, np.repeat(to_word, counts), len(used)).astype(np.float32)
        to_class = pull @ vectors
        gradients = pull[:, None] * direction, np.stack([-to_class, to_class], axis=1)
        for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.05 * (m / (1 - 0.9**epoch)) / (np.sqrt(v / (1 - 0.99**epoch)) + 3e-5)
    weights = np.zeros(BUCKETS)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts, half of either class, picked by a
    hash of their id.  Ids with a crc32 that 5 divides are held out."""
    usable = labels.where("doc_id is not null and toxic in (0, 1) and not " + HELD_OUT).select("doc_id", "toxic")
    picked = [usable.where(f"toxic = {c}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1]).distinct()), "doc_id")
    found = sample.where("text is not null").toPandas().sort_values(["doc_id", "text"])
    return fit(found["text"].tolist(), found["toxic"].to_numpy(np.int64))


HELD_OUT = "(crc32(cast(doc_id as string)) % 5 = 0)"


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text (null: empty) in
    ``score_col``, which replaces a column of that name; all rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != score_col]

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.fillna("").tolist()))

    return docs.select(*columns, F.pandas_udf(score, "double")(text_col).alias(score_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with the columns as they are."""
    return score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")
