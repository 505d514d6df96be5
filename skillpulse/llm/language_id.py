"""Identify the language of whole texts from averaged subword embeddings.

Every byte n-gram of a text picks an embedding by its hash; the average goes
through a linear softmax.  Stochastic gradient descent in NumPy fits both on a
bounded sample.  A temperature and a rejection threshold, fitted on sample
texts that the descent didn't see, turn the outputs into probabilities and a
decision to trust them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .samples import is_held_out, labelled_sample
from .text_hash import PIECE_BYTES, text_bytes

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 1500  # bound of the training sample
NGRAMS = (2, 3, 4)
BUCKET_BITS = 14  # buckets for each n-gram length
DIMENSIONS = 16
EPOCHS = 4
LEARNING_RATE = 0.5
KEPT_SHARE = 0.999  # of the rightly identified calibration texts, so many pass the rejection threshold

N_BUCKETS = len(NGRAMS) << BUCKET_BITS  # one more stands for n-grams that cross the end of a text
_TABLES = np.random.default_rng(7).integers(0, 1 << 32, (len(NGRAMS), max(NGRAMS), 256), dtype=np.uint32)


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes with Latin letters in lower case and everything but letters as spaces."""
    data = data.copy()
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data[upper] += 32
    data[(data < 97) | ((data > 122) & (data < 128))] = 32
    return data


def _buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of every n-gram: a row for each length, a column for each byte of ``data``."""
    data = _letters(data)
    result = np.full((len(NGRAMS), len(data)), N_BUCKETS, np.int32)
    for row, n in enumerate(NGRAMS):
        count = len(data) - n + 1
        if count <= 0:
            continue
        hashed = _TABLES[row, 0][data[:count]]
        for k in range(1, n):
            hashed = hashed ^ _TABLES[row, k][data[k : k + count]]
        result[row, :count] = (hashed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32) + (row << BUCKET_BITS)
        blank = (data[:count] == 32) & (data[1 : count + 1] == 32)
        result[row, :count][blank] = N_BUCKETS
        filled = offsets[1:] > offsets[:-1]
        crossing = np.maximum(offsets[1:][filled, None] - np.arange(1, n), offsets[:-1][filled, None])
        result[row, crossing[crossing < len(data)]] = N_BUCKETS
    return result


@dataclass
class LanguageModel:
    """Languages, the weight of every bucket for each of them, and the calibration."""

    languages: list[str]
    weights: np.ndarray  # buckets x (languages + 1); the last column counts real n-grams
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Unscaled score of every language for every text."""
        data, offsets = text_bytes(texts)
        sums = np.zeros((len(offsets) - 1, self.weights.shape[1]))
        # Pieces overlap by the longest n-gram, so that a long text counts whole.
        for low in range(0, len(data), PIECE_BYTES):
            high = min(low + PIECE_BYTES, len(data))
            edge = min(high + max(NGRAMS) - 1, len(data))
            first, last = np.searchsorted(offsets, low, side="right") - 1, np.searchsorted(offsets, high)
            bounds = np.clip(offsets[first : last + 1], low, edge) - low
            bounds[-1] = min(offsets[last], edge) - low
            buckets = _buckets(data[low:edge], bounds)[:, : high - low]
            filled = np.flatnonzero(bounds[:-1] < np.minimum(bounds[1:], high - low))
            for row in buckets:
                sums[first + filled] += np.add.reduceat(self.weights[row], bounds[filled], axis=0)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1) + self.bias

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of every text and its calibrated probability."""
        probabilities = softmax(self.logits(texts) / self.temperature)
        best = probabilities.argmax(axis=1)
        return best, probabilities[np.arange(len(best)), best]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of each row."""
    exponent = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exponent / exponent.sum(axis=-1, keepdims=True)


def fit_language_model(sample: pa.Table, seed: int = 0) -> LanguageModel:
    """Fit embeddings, softmax and calibration on a table of text and label."""
    languages = sorted(set(sample["label"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((N_BUCKETS + 1, 1), np.float32), np.zeros(0))
    labels = np.array([languages.index(x) for x in sample["label"].to_pylist()])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    fitted, held = order[len(order) // 5 :], order[: len(order) // 5]
    data, offsets = text_bytes(sample["text"])
    bags = {}
    for i in fitted.tolist():
        text = data[offsets[i] : offsets[i + 1]]
        bucket, count = np.unique(_buckets(text, np.array([0, len(text)])), return_counts=True)
        real = bucket < N_BUCKETS
        if real.any():
            bags[i] = bucket[real], (count[real] / count[real].sum()).astype(np.float32)

    embeddings = rng.normal(0, 0.1, (N_BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax_weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, step = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(list(bags)).tolist():
            bucket, share = bags[i]
            rate = LEARNING_RATE * (1 - step / steps)
            average = share @ embeddings[bucket]
            error = softmax(average @ softmax_weights + bias)
            error[labels[i]] -= 1
            back = softmax_weights @ error
            softmax_weights -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            # Each n-gram has a small share of the average, so its step is scaled up by their number.
            embeddings[bucket] -= rate * np.minimum(1, share * len(share))[:, None] * back
            step += 1

    weights = np.zeros((N_BUCKETS + 1, len(languages) + 1), np.float32)
    weights[:-1, :-1], weights[:-1, -1] = embeddings @ softmax_weights, 1
    model = LanguageModel(languages, weights, bias)
    return _calibrate(model, sample["text"].take(pa.array(held)), labels[held]) if len(held) else model


def _calibrate(model: LanguageModel, texts: pa.Array, labels: np.ndarray) -> LanguageModel:
    logits, rows = model.logits(texts), np.arange(len(labels))
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[rows, labels], 1e-12)).mean()
    model.temperature = float(min(np.geomspace(0.5, 20, 40), key=loss))
    probabilities = softmax(logits / model.temperature)
    right = probabilities.argmax(axis=1) == labels
    if right.any():
        model.threshold = float(min(0.5, np.quantile(probabilities[rows, labels][right], 1 - KEPT_SHARE)))
    return model


def train_language_model(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of ``texts`` (columns text and label)."""
    return fit_language_model(labelled_sample(texts.where(has_letters(F.col("text"))), per_language))


def has_letters(text: Column) -> Column:
    """Whether a text holds any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_column(model: LanguageModel, text: Column) -> Column:
    """Language of a text as a struct: lang, score (0 to 1) and accepted.

    Null texts and texts without letters give ``und`` with score 0, and so
    does every text if the model has seen no labelled text.  Others get the
    likeliest language; ``accepted`` is false below the model's threshold.
    """
    names = pa.array([*model.languages, UNKNOWN])

    def identify(texts: pa.Array) -> pa.Array:
        best, score = model.predict(texts)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(best)), pa.array(score, pa.float64()), pa.array(score >= model.threshold)],
            ["lang", "score", "accepted"],
        )

    identify.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    kind = "struct<lang: string, score: double, accepted: boolean>"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return unknown
    return F.when(has_letters(text), F.arrow_udf(identify, kind)(text)).otherwise(unknown)


def labelled_documents(docs: DataFrame) -> DataFrame:
    """Id, text and language of the documents that classifiers may learn from."""
    return docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", "text", F.col("lang").alias("label"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents whose language is identified with enough confidence, all columns unchanged.

    Every row is judged by its own text, repeated ones too.  Null texts and
    texts without letters go.  The model learns from the column lang; if no
    text to learn from has a language, nothing can be identified and a
    ValueError is raised.  An empty table stays empty.
    """
    model = train_language_model(labelled_documents(docs))
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document with letters in its text has a lang to learn from")
    judged = docs.select(F.struct("*").alias("doc"), language_column(model, F.col("text")).alias("language"))
    return judged.where("language.accepted").select("doc.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with its probability and whether the prediction is trusted."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(labelled_documents(docs))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), language_column(model, F.col("text")).alias("language")).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )
