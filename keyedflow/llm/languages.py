"""Language identification from hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Subwords hash to 2 ** BITS buckets.
BITS = 17
DIMENSION = 16
LONGEST = 3
# Labelled documents to learn from, per language; the rest only get predictions.
TRAINING_DOCUMENTS = 600
EPOCHS = 3
RATE = 0.2
# Least score of a prediction that is accepted.
LEAST_SCORE = 0.5
# Characters hashed at once, which bounds the memory a long text takes.
BLOCK = 1 << 20


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of up to ``LONGEST`` characters, in blocks; case and kind of white space don't count."""
    padded = f" {' '.join(text.lower().split())} "
    for start in range(0, len(padded), BLOCK):
        chars = np.frombuffer(padded[start:start + BLOCK + LONGEST - 1].encode("utf-32-le", "replace"), "<u4")
        hashed = np.zeros(len(chars), np.uint32)
        grams = []
        for n in range(LONGEST):
            hashed = hashed[:len(chars) - n] * np.uint32(0x01000193) + chars[n:]
            grams.append(hashed * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS))
        yield np.concatenate(grams)


def subword_counts(text: str) -> np.ndarray:
    return sum(np.bincount(block, minlength=1 << BITS) for block in subwords(text))


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Scores per subword bucket and language; a text's scores are their mean.

    The table's last column is 1 for subwords seen in training; the others
    score 0 for every language. ``heat`` divides the scores, so that the top
    probability is how often such a prediction is right.
    """

    languages: list[str]
    table: np.ndarray
    heat: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its score; ``und`` and 0 for a text without letters or a model without languages.

        The score is the language's probability times the share of subwords
        seen in training, which is low for texts in none of the languages.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, grams = np.zeros(len(self.languages) + 1), 0
        for block in subwords(text):
            total += self.table.take(block, axis=0).sum(axis=0)
            grams += len(block)
        *scores, known = total / grams
        likely = softmax(np.array(scores) / self.heat) * known
        best = int(likely.argmax())
        return self.languages[best], float(likely[best])


def train(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Learn subword embeddings and a linear softmax over their average, by stochastic gradient descent.

    Every fifth text only calibrates the scores: the heat with the least log
    loss is taken, where a few calibration texts count as wrong, so that
    scores never reach certainty.
    """
    languages = sorted(set(labels))
    wanted = np.array([languages.index(label) for label in labels])
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1 / DIMENSION, 1 / DIMENSION, (1 << BITS, DIMENSION))
    weights = np.zeros((DIMENSION, len(languages)))
    rows = []
    for text in texts:
        counts = subword_counts(text)
        used = counts.nonzero()[0]
        rows.append((used, counts[used] / counts.sum()))
    held = np.arange(len(texts)) % 5 == 4
    learned = np.flatnonzero(~held) if held.any() else np.arange(len(texts))
    steps, step = EPOCHS * len(learned), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(learned):
            used, share = rows[i]
            mean = share @ embeddings[used]
            error = softmax(mean @ weights)
            error[wanted[i]] -= 1
            rate = RATE * (1 - step / steps)
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            # Scaled so that the average moves by a whole step, however many subwords share it.
            embeddings[used] -= rate * np.outer(share / (share @ share), back)
            step += 1
    seen = np.zeros((1 << BITS, 1), bool)
    for i in learned:
        seen[rows[i][0]] = True
    model = LanguageModel(languages, np.hstack([np.where(seen, embeddings @ weights, 0), seen]).astype(np.float32))
    check = np.flatnonzero(held) if held.any() else learned
    scores = np.stack([rows[i][1] @ model.table[rows[i][0], :-1] for i in check])
    wrong = 1 / (len(check) + 2)
    goal = np.full(scores.shape, wrong / max(1, len(languages) - 1))
    goal[np.arange(len(check)), wanted[check]] = 1 - wrong
    model.heat = float(min(np.geomspace(0.01, 100, 100), key=lambda heat: -(
        goal * np.log(softmax(scores / heat) + 1e-12)).sum()))
    return model


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Train on whole texts of up to ``documents`` rows per language, chosen by a hash of doc_id.

    Takes ``doc_id, text, lang``; rows with a null or empty text or no lang
    are left out. Without any labelled row the model knows no language.
    """
    known = labelled.where("doc_id is not null and lang is not null and length(text) > 0")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # At most ``documents`` ids per language.
    chosen = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= documents).select("doc_id")
    rows = known.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "text", "lang") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    if not rows:
        return LanguageModel([], np.zeros((1, 1), np.float32))
    return train([row.text for row in rows], [row.lang for row in rows])


def identify(docs: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """Add ``lang_pred``, ``score`` (from 0 to 1) and ``accepted`` to every row, from ``text`` alone.

    A prediction is accepted if it scores ``least_score`` or more. A
    null text or one without a letter gives ``und``, 0 and false.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(text: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in text.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang_pred", "score"])

    found = docs.withColumn("found", predict("text"))
    return found.select(*docs.columns, "found.lang_pred", "found.score",
                        ((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)).alias("accepted"))
