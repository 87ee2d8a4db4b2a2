"""Spelling variants: words one edit away from a far more frequent word.

Comparing every word with every other is out of the question, and so is listing all strings one edit
away from a word when the alphabet has dozens of letters.  So letters are hashed to a few symbols first:

1. Every word of the vocabulary is reduced to its sequence of symbols.
2. The full neighbourhood of a reduced word (itself and every deletion, replacement and insertion of one
   symbol) is short, and it holds the reduced form of every word that is one edit away.
3. Neighbourhoods are joined with the reduced vocabulary, and the pairs found are verified on the
   words themselves.

Reduced words are compared as 64-bit hashes of their symbols, which can be updated for an edit at any
place, so a word of any length costs a constant amount a letter.  A bitmap of the reduced vocabulary
drops most neighbours before they are shuffled.  Equal hashes of different words only add pairs to verify.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from farebox.llm.bitmaps import bitmap, bits_for, is_set
from farebox.llm.shingles import mix
from farebox.llm.storage import stored

#: Letters of words: those of ASCII and Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Letters whose edits are listed at once.
_LETTERS_AT_ONCE = 1 << 15
#: Bits of the bitmap for each word, and which parts of its hash say where three of them are set.
_BITS_PER_WORD = 100
_SHIFTS = (0, 17, 34)


def word_occurrences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     min_length: int = 7) -> DataFrame:
    """``(id, word)`` for every maximal run of at least ``min_length`` letters; only A-Z are lower-cased.

    A null or empty text has no words; rows without an id keep theirs.
    """
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"[{LETTERS}]{{{min_length},}}+"), F.lit(0))
    word = F.col("word")
    lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.col(id_column).alias("id"), F.explode(runs).alias("word"))
            .select("id", F.when(word == F.lower(word), word).otherwise(lowered).alias("word")))


class _Reduced:
    """The words of a batch as symbols, with the hash of every prefix."""

    def __init__(self, words: list[str], symbols: int):
        self.values = mix(np.arange(1, symbols + 1, dtype=np.uint64)) | np.uint64(1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), lengths)
        starts = np.cumsum(lengths) - lengths
        powers = np.full(int(lengths.max(initial=0)) + 1, _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        self.power = powers[np.arange(len(letters)) - starts[self.word]]
        self.value = self.values[(mix(letters) % np.uint64(symbols)).astype(np.int64)]
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(self.value * self.power, out=sums[1:])
        self.before = sums[:-1] - sums[starts[self.word]]
        self.whole = sums[starts + lengths] - sums[starts]
        self.end = powers[lengths]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(words, hashes)`` of every edit, in parts of bounded size; edits with the same result repeat."""
        everyone = np.arange(len(self.whole))
        yield everyone, self.whole
        yield _grid(everyone, self.whole[:, None] + self.values * self.end[:, None])  # a symbol at the end
        for first in range(0, len(self.word), _LETTERS_AT_ONCE):
            at = slice(first, first + _LETTERS_AT_ONCE)
            word, power, value, before = self.word[at], self.power[at], self.value[at], self.before[at]
            whole = self.whole[word]
            yield word, before + (whole - before - value * power) * _INVERSE
            yield _grid(word, whole[:, None] + (self.values - value[:, None]) * power[:, None])
            yield _grid(word, (before + (whole - before) * _BASE)[:, None] + self.values * power[:, None])


def _grid(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(words, hashes.shape[1]), hashes.reshape(-1)


def _with_reduced(words: DataFrame, symbols: int) -> DataFrame:
    """Add ``reduced``, the hash of each word's symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = mix(_Reduced(batch.column(0).to_pylist(), symbols).whole)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(hashes.view(np.int64))],
                                             names=["word", "n", "reduced"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, reduced long")


def _neighbourhoods(vocabulary: DataFrame, symbols: int, bits: int) -> DataFrame:
    """``(word, n, reduced)`` for each hash near a word's own that may belong to a word of the vocabulary."""
    mask = 2**bits - 1
    places = F.array(*[F.shiftright("reduced", shift).bitwiseAND(F.lit(mask)) for shift in _SHIFTS])
    known = vocabulary.sparkSession.sparkContext.broadcast(
        bitmap(vocabulary.select(F.explode(places).alias("place")), F.col("place"), bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words, hashes in _Reduced(batch.column(0).to_pylist(), symbols).neighbours():
                hashes = mix(hashes).view(np.int64)
                for shift in _SHIFTS:
                    hit = is_set(known.value, hashes >> shift & mask)
                    words, hashes = words[hit], hashes[hit]
                found.append(np.stack([words, hashes]))
            found = np.unique(np.concatenate(found, axis=1), axis=1)
            rows = pa.array(found[0])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found[1])],
                                             names=["word", "n", "reduced"])

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n long, reduced long")


@F.pandas_udf(BooleanType())
def _one_edit(words: pd.Series, others: pd.Series) -> pd.Series:
    """Whether one inserted, deleted or replaced code point makes the one word of the other; linear in their length."""
    found = []
    for word, other in zip(words, others):
        longer = len(word) - len(other)
        at = len(commonprefix((word, other)))
        found.append(word != other and -1 <= longer <= 1 and word[at + (longer >= 0):] == other[at + (longer <= 0):])
    return pd.Series(found, dtype=bool)


def near_words(vocabulary: DataFrame, symbols: int = 12) -> DataFrame:
    """``(word, n, other, other_n)`` for every two words of ``vocabulary(word, n)`` that are one edit apart, both ways.

    An edit inserts, deletes or replaces one code point.  Words must be distinct.
    """
    reduced = stored(_with_reduced(vocabulary, symbols), "reduced_words")
    hoods = _neighbourhoods(reduced, symbols, bits_for(reduced.count(), _BITS_PER_WORD))
    others = reduced.select("reduced", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return hoods.join(others, "reduced").where(_one_edit("word", "other")).drop("reduced")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms(word, form)`` ends.

    Every round doubles the steps followed.  A form is several times as frequent as its word, so chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", "root", "next"), "word_roots")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10,
                      symbols: int = 12) -> DataFrame:
    """The vocabulary of ``occurrences(word)`` with the form that each rare spelling stands for.

    Words are the distinct values of at least ``min_length`` code points and ``min_count`` occurrences.
    Returns ``word``; ``form``, its most frequent near word (of equally frequent ones the first by code
    points) if that is at least ``times`` as frequent, else null; ``root``, the end of the chain of forms;
    ``n``, ``n_near`` and ``form_n``.  Null words don't count.
    """
    words = stored(occurrences.where(F.char_length("word") >= min_length).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = (near_words(words, symbols).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    form_n = -F.col("best.less")
    is_form = form_n >= times * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, form_n).alias("form_n")), "word_forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
