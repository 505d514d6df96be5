"""Score toxicity with a small convolutional text classifier.

A word's embedding is the sum of those that its hash and the hashes of its
first letters pick, so that inflected forms share what they have in common.  Filters of several widths slide over them, the
strongest response of each filter in the whole text is kept, and a linear layer
turns these into one score.

All labelled texts are learned from.  Every task goes through its own texts with
the same weights to begin with, and what the tasks have learned is averaged
after each pass.  A fifth of the texts is kept from the network and calibrates a
threshold for each language, as identified from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .language_id import LanguageModel, labelled_documents, train_language_model
from .samples import attach_labels, is_held_out
from .text_hash import text_bytes, word_hashes

TEXTS_PER_PART = 5000  # that one task learns from between two averages
WORD_BITS = 20
HEAD_BYTES = (4, 5)  # beginnings of words that have embeddings of their own
LEAST_TEXTS = 5  # buckets in fewer labelled texts have no embedding, so that no text is learned by its own words
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 12  # of each width
EPOCHS = 8
LEARNING_RATE = 0.05
LEAST_ERROR = 0.01  # a text judged better than this has nothing more to teach in this pass
LEAST_CALIBRATION = 20  # toxic texts a language needs for a threshold of its own
PIECE_WORDS = 20_000
BINS_PER_UNIT = 256  # of the logit, for calibration
FIXED_POINT = 2.0**30  # weights are averaged as whole multiples of 1 / FIXED_POINT, so that the order of tasks doesn't matter

#: Words are runs of letters and digits; other ASCII characters separate them.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word and of its beginnings (a row each), and the number of words of each text."""
    hashes, counts = word_hashes(*text_bytes(texts), SEPARATORS, heads=HEAD_BYTES)
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), counts


@dataclass
class ToxicityModel:
    """Weights of the network and the logit that counts as toxic in each language."""

    rows: np.ndarray  # embedding of each bucket; rare ones have the first, which is zero
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray  # a single number
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.0  # for languages without their own

    def pooled(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Strongest response of every filter in every text, 0 where none is positive."""
        result = np.zeros((len(counts), len(WIDTHS) * FILTERS), np.float32)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        n_words = words.shape[1]
        for low in range(0, n_words, PIECE_WORDS):
            high = min(low + PIECE_WORDS, n_words)
            vectors = self.embeddings[words[:, low : high + max(WIDTHS) - 1]].sum(axis=0)
            first, last = np.searchsorted(bounds, low, side="right") - 1, np.searchsorted(bounds, high)
            texts = first + np.flatnonzero(counts[first:last])
            starts, ends = np.maximum(bounds[texts], low) - low, bounds[texts + 1] - low
            for w, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
                columns = slice(w * FILTERS, (w + 1) * FILTERS)
                responses = np.full((high - low, FILTERS), -np.inf, np.float32)
                n = min(high - low, len(vectors) - width + 1)
                if n > 0:
                    responses[:n] = sum(vectors[k : k + n] @ weights[k] for k in range(width)) + self.filter_bias[columns]
                for back in range(1, width):  # windows that would cross the end of a text
                    crossing = ends - back
                    responses[crossing[(crossing >= 0) & (crossing < high - low)]] = -np.inf
                result[texts, columns] = np.maximum(result[texts, columns], np.maximum.reduceat(responses, starts, axis=0))
        return result

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Raw score of every text."""
        words, counts = _words(texts)
        return self.pooled(self.rows[words], counts) @ self.output + self.bias


def _split_words(texts: pa.Array) -> list[np.ndarray]:
    words, counts = _words(texts)
    return np.split(words, np.cumsum(counts)[:-1], axis=1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash buckets of each text's words, so that they are cut and hashed once for all passes."""
    for batch in batches:
        words = [text.astype(np.int32).tobytes() for text in _split_words(batch["text"])]
        # Only texts that calibrate are read again.
        texts = pc.if_else(batch["held"], batch["text"], pa.scalar(None, pa.string()))
        yield pa.RecordBatch.from_arrays([texts, pa.array(words, pa.binary()), batch["toxic"], batch["held"]], ["text", "words", "toxic", "held"])


def _stored_words(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(words, np.int32).reshape(1 + len(HEAD_BYTES), -1) for words in column.to_pylist()]


def _network(weights: np.ndarray, rows: np.ndarray) -> ToxicityModel:
    """The model whose arrays are views of ``weights``: embeddings first, then all else, in rows of one length."""
    rest, at = weights[rows.max() + 1 :].reshape(-1), 0
    views = []
    for shape in [(width, DIMENSIONS, FILTERS) for width in WIDTHS] + [(len(WIDTHS) * FILTERS,)] * 2 + [(1,)]:
        size = int(np.prod(shape))
        views.append(rest[at : at + size].reshape(shape))
        at += size
    return ToxicityModel(rows, weights[: rows.max() + 1], views[: len(WIDTHS)], *views[len(WIDTHS) :])


def _first_weights(rows: np.ndarray, seed: int = 0) -> np.ndarray:
    """Random weights to begin with."""
    rng = np.random.default_rng(seed)
    n_rest = sum(WIDTHS) * DIMENSIONS * FILTERS + 2 * len(WIDTHS) * FILTERS + 1
    weights = np.zeros((rows.max() + 1 - (-n_rest // DIMENSIONS), DIMENSIONS), np.float32)
    model = _network(weights, rows)
    model.embeddings[1:] = rng.normal(0, 0.03, model.embeddings[1:].shape)
    for filters in model.filters:
        filters[:] = rng.normal(0, 0.3, filters.shape)
    model.output[:] = rng.normal(0, 0.1, model.output.shape)
    return weights


def _learn(model: ToxicityModel, text: np.ndarray, toxic: float, rate: float) -> None:
    """One step of gradient descent over one text in full length."""
    pooled, places = np.zeros(len(model.output), np.float32), []
    vectors = sum(np.take(model.embeddings, words, axis=0) for words in text)
    # What each filter makes of each word, in one product; a row for each word that a filter spans.
    parts = np.concatenate([part.T for filters in model.filters for part in filters]) @ vectors.T
    parts = parts.reshape(sum(WIDTHS), FILTERS, -1)
    for w, width in enumerate(WIDTHS):
        n = text.shape[1] - width + 1
        if n <= 0:
            break
        columns, first = slice(w * FILTERS, (w + 1) * FILTERS), sum(WIDTHS[:w])
        responses = parts[first, :, :n]
        for k in range(1, width):
            responses = responses + parts[first + k, :, k : k + n]
        places.append(responses.argmax(axis=1))
        pooled[columns] = np.maximum(responses[np.arange(FILTERS), places[-1]] + model.filter_bias[columns], 0)
    error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias[0], -30, 30))) - toxic
    if abs(error) < LEAST_ERROR:
        return
    back = error * model.output * (pooled > 0)
    model.output -= rate * error * pooled
    model.bias -= rate * error
    model.filter_bias -= rate * back
    # Only the window that gave a filter's maximum learns from it.
    at_words, changes = [], []
    for w, (width, at) in enumerate(zip(WIDTHS, places)):
        part = back[w * FILTERS : (w + 1) * FILTERS]
        for k in range(width):
            at_words.append(at + k)
            changes.append((model.filters[w][k] * part).T)
            model.filters[w][k] -= rate * vectors[at + k].T * part
    if places:
        change = rate * np.concatenate(changes)
        for row in text[:, np.concatenate(at_words)]:
            np.subtract.at(model.embeddings, row, change * (row > 0)[:, None])


def _known_buckets(texts: DataFrame) -> np.ndarray:
    """Number of the embedding of each bucket: from 1 for those in enough texts, 0 for all others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << WORD_BITS, np.int64)
        for batch in batches:
            for text in _stored_words(batch["words"]):
                seen[np.unique(text)] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["bucket", "n"])

    counts = texts.select("words").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    known = np.zeros(1 << WORD_BITS, bool)
    # Their number is bounded by that of the buckets.
    known[counts.where(F.col("n") >= LEAST_TEXTS).select("bucket").toArrow()["bucket"].to_numpy()] = True
    return np.where(known, np.cumsum(known), 0).astype(np.int32)


def _one_pass(texts: DataFrame, weights: np.ndarray, rows: np.ndarray, number: int, per_part: float) -> np.ndarray:
    """Weights after every task has learned from its texts: the mean of the tasks that changed them."""
    shared = texts.sparkSession.sparkContext.broadcast((weights, rows))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows = shared.value
        own, done, rng = before.copy(), 0, np.random.default_rng(number)
        model = _network(own, rows)
        for batch in batches:
            words, toxic = _stored_words(batch["words"]), batch["toxic"].to_numpy(zero_copy_only=False)
            for i in rng.permutation(len(words)).tolist():
                _learn(model, rows[words[i]], float(toxic[i]), LEARNING_RATE * (1 - (number + min(1.0, done / per_part)) / EPOCHS))
                done += 1
        changed = np.flatnonzero((own != before).any(axis=1))
        values = np.round(own[changed].astype(np.float64) * FIXED_POINT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, values.T)], ["row", *names])

    names = [f"w{i}" for i in range(DIMENSIONS)]
    learned = texts.select("words", "toxic").mapInArrow(learn, ", ".join(f"{name} long" for name in ["row", *names]))
    # One row for each row of weights, however many texts there are.
    means = learned.groupBy("row").agg(*[(F.sum(name) / F.count(F.lit(1)) / FIXED_POINT).alias(name) for name in names]).toArrow()
    shared.unpersist()
    weights = weights.copy()
    weights[means["row"].to_numpy()] = np.stack([means[name].to_numpy() for name in names], axis=1)
    return weights


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The logit that splits toxic from other texts with the highest balanced accuracy, in the middle of its range.

    ``toxic`` and ``clean`` count the texts at each of the distinct ``logits``.
    """
    order = np.argsort(logits)
    logits, toxic, clean = logits[order], toxic[order], clean[order]
    below = lambda counts: np.concatenate([[0], np.cumsum(counts)]) / max(1, counts.sum())
    right = below(clean) - below(toxic)
    best = np.flatnonzero(right >= right.max() - 1e-12)
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def _calibrate(model: ToxicityModel, languages: LanguageModel, texts: DataFrame) -> None:
    """Set the thresholds from the scores of all ``texts``, counted by language, label and bin of the logit."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spoken = languages.predict(batch["text"])[0] if languages.languages else np.zeros(len(batch), np.int64)
            bins = np.round(np.clip(model.logits(batch["text"]).astype(np.float64), -30, 30) * BINS_PER_UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(spoken, pa.int64()), pa.array(bins), batch["toxic"]], ["language", "bin", "toxic"])

    judged = texts.select("text", "toxic").mapInArrow(judge, "language long, bin long, toxic boolean")
    counts = judged.groupBy("language", "bin").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).toArrow()
    language, bins, toxic, clean = (counts[name].to_numpy() for name in ("language", "bin", "toxic", "clean"))
    places, at = np.unique(bins, return_inverse=True)
    model.threshold = _best_threshold(places / BINS_PER_UNIT, np.bincount(at, toxic), np.bincount(at, clean))
    for i, name in enumerate(languages.languages):
        mine = language == i
        if toxic[mine].sum() >= LEAST_CALIBRATION and clean[mine].any():
            model.thresholds[name] = _best_threshold(bins[mine] / BINS_PER_UNIT, toxic[mine], clean[mine])


def train_toxicity_model(texts: DataFrame, languages: LanguageModel) -> ToxicityModel | None:
    """Fit on all ``texts`` (columns text and label, 0 or 1, and doc_id if there is one); None if they don't hold both labels.

    Rows with a null text or label are ignored.
    """
    ship_package(texts.sparkSession)
    key = [c for c in ("doc_id", "text") if c in texts.columns]
    texts = texts.dropna(subset=["text", "label"])
    parts = max(1, -(-texts.count() // TEXTS_PER_PART))
    # Copies of a text are all learned from or all calibrate.
    rows = texts.select(
        "text", (F.col("label").cast("string") == "1").alias("toxic"), (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held"), F.xxhash64(*key).alias("place")
    ).repartition(parts, "place").sortWithinPartitions("place", "toxic").drop("place")
    stored = rows.mapInArrow(_encode, "text string, words binary, toxic boolean, held boolean").persist(StorageLevel.DISK_ONLY)
    sizes = {(r["held"], r["toxic"]): r["count"] for r in stored.groupBy("held", "toxic").count().collect()}
    size = lambda held, toxic: sizes.get((held, toxic), 0)
    if not all(size(True, toxic) + size(False, toxic) for toxic in (True, False)):
        stored.unpersist()
        return None
    # Where there are too few texts to keep some of both labels apart, all of them do both.
    apart = all(size(held, toxic) for held in (True, False) for toxic in (True, False))
    learned = stored.where(~F.col("held")) if apart else stored
    n = sum(count for (held, _), count in sizes.items() if not (apart and held))
    buckets = _known_buckets(learned)
    weights = _first_weights(buckets)
    for number in range(EPOCHS):
        weights = _one_pass(learned, weights, buckets, number, n / parts)
    model = _network(weights, buckets)
    _calibrate(model, languages, stored.where("held") if apart else rows)
    stored.unpersist()
    return model


def toxicity_column(model: ToxicityModel | None, languages: LanguageModel, text: Column) -> Column:
    """Toxicity of a text from 0 to 1, where 0.5 is the threshold of its language.

    Null counts as the empty text, which gets the score of a text without any
    telling word.  Without a model (no labelled texts) every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    thresholds = np.array([model.thresholds.get(x, model.threshold) for x in languages.languages] or [model.threshold])

    def score(texts: pa.Array) -> pa.Array:
        spoken = languages.predict(texts)[0] if languages.languages else np.zeros(len(texts), np.int64)
        return pa.array(1 / (1 + np.exp(-np.clip(model.logits(texts).astype(np.float64) - thresholds[spoken], -30, 30))))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    languages = train_language_model(labelled_documents(docs))
    texts = attach_labels(docs.where(~is_held_out(F.col("doc_id"))), labels)
    model = train_toxicity_model(texts, languages)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_column(model, languages, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
