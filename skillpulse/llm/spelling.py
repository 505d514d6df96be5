"""Group spelling variants of words with their commonest form.

Two words are near if one edit of one letter turns one into the other.
Letters are hashed to a few symbols first.  The full one-edit neighbourhood of
a reduced word is then small enough to write out, and a join with the reduced
vocabulary finds all words that can be near; the original strings decide.  No
word is compared with all others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.writer import write_and_reload
from .id_filter import mark_possible
from .text_hash import mix, small_batches

MIN_CHARS = 6
MIN_COUNT = 5
DOMINANCE = 5  # a form is at least this many times as frequent as its variant
CELLS = 1 << 17  # codes written out at a time

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _count_words(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    run = re.compile("[a-zÀ-ÿ]{%d,}" % min_chars)
    for batch in small_batches(batches):
        counts = Counter()
        for text in batch.column("text").cast(pa.large_binary()):
            if text.is_valid:
                # Lower-casing bytes changes A-Z only.
                counts.update(run.findall(text.as_py().lower().decode()))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often every word stands in the texts of ``docs``: word and n.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased.  Shorter and rarer ones are left out; null texts have none.
    """
    counted = docs.select("text").mapInArrow(lambda b: _count_words(b, min_chars), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _neighbourhood(symbols: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Codes of all strings within one edit of each reduced word.

    ``symbols`` has a row of symbol values for each word, all of one length.
    The code of a string is the sum of its symbols times powers of a base, so
    an edit shifts what follows it by one power.  The first column is the word's own.
    """
    n, length = symbols.shape
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, _BASE)]), dtype=np.uint64)
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(symbols * powers[:length], axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    removed = before[:, :-1] + (whole - before[:, 1:]) * _BASE_INVERSE
    replaced = (whole - symbols * powers[:length])[:, :, None] + powers[:length, None] * alphabet
    inserted = (before + (whole - before) * _BASE)[:, :, None] + powers[:, None] * alphabet
    return np.concatenate([whole, removed, replaced.reshape(n, -1), inserted.reshape(n, -1)], axis=1)


def _reduced(batches: Iterator[pa.RecordBatch], n_symbols: int, around: bool) -> Iterator[pa.RecordBatch]:
    """Each word with its own code, or with the distinct codes ``around`` it, its whole neighbourhood."""
    alphabet = mix(np.arange(1, n_symbols + 1, dtype=np.uint64))
    for batch in batches:
        words = batch.column("word")
        letters = [np.frombuffer(w.as_py().encode("utf-32-le"), "<u4") for w in words]
        sizes = np.array([len(x) for x in letters], np.int64)
        for length in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == length)
            step = max(1, CELLS // ((2 * length + 2) * (n_symbols + 1)))
            for low in range(0, len(same), step):
                chosen = same[low : low + step]
                with np.errstate(over="ignore"):
                    place = mix(np.stack([letters[i] for i in chosen]).astype(np.uint64)) % np.uint64(n_symbols)
                    codes = _neighbourhood(alphabet[place], alphabet).view(np.int64)
                codes = np.sort(codes if around else codes[:, :1], axis=1)
                first = np.concatenate([np.ones((len(codes), 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
                bounds = np.concatenate([[0], np.cumsum(first.sum(axis=1))])
                yield pa.RecordBatch.from_arrays(
                    [words.take(pa.array(chosen)), batch.column("n").take(pa.array(chosen)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(codes[first]))],
                    ["word", "n", "codes"],
                )


def near_words(words: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """All ordered pairs of words one edit apart: word, n, near, near_n.

    ``words`` has distinct words of at least ``min_chars`` letters and their counts n.
    """
    # With as many symbols as this, the shortest words have as many codes as there are words.
    n_symbols = max(4, int(np.ceil(words.count() ** (1 / min_chars))))
    reduced = lambda around: (
        words.select("word", "n").mapInArrow(lambda b: _reduced(b, n_symbols, around), "word string, n bigint, codes array<bigint>")
        .select("word", "n", F.explode("codes").alias("code"))
    )
    vocabulary, around = reduced(False).toDF("near", "near_n", "code"), reduced(True)
    # Most codes belong to no word; they go before the shuffle.
    around = mark_possible(around, vocabulary.select("code"), "code").where("possible").select("row.*")
    return around.join(vocabulary, "code").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _follow(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms that starts at every word (columns word and form).

    Every round doubles the steps taken.  A form is much more frequent than
    its variant, so chains are short and never closed.
    """
    run_dir = new_run_dir(forms.sparkSession, "spelling")
    links, step = forms.select("word", F.col("form").alias("root")), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = write_and_reload(longer, "spelling", f"roots-{step}", run_dir)
        links, step = longer.select("word", "root"), step + 1
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, dominance: int = DOMINANCE) -> DataFrame:
    """The form that every word is probably a misspelling of.

    ``words`` has distinct words and their counts n (see ``word_counts``).
    Returns a row for each: word, form (the near word with the largest n, ties
    to the first in code-point order, if its n is at least ``dominance`` times
    the word's; else null), root (the last word that forms lead to; the word
    itself if it has none), n, n_near (number of near words) and form_n.
    """
    words = write_and_reload(words.select("word", "n"), "spelling", "words")
    best = near_words(words, min_chars).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    is_form = -F.col("best.order") >= dominance * F.col("n")
    judged = write_and_reload(
        words.join(best, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form_n"),
        ), "spelling", "judged",
    )
    roots = _follow(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
