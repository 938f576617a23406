"""Group words that are spelled almost alike, one edit apart.

Letters are hashed to a few symbols.  Words one edit apart are then equal or one edit
apart in symbols too, and a reduced word has only a few dozen neighbours, where a word
over the whole alphabet has hundreds.  Every word's full neighbourhood is joined with the
reduced vocabulary, and the words that meet are compared letter by letter.  A reduced word
goes by a number that is a sum over its symbols, so a neighbour's number follows from the
word's own with a few additions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from spark_telemetry.operators.common import materialize
from spark_telemetry.session import work_path

WORDS = re.compile("[A-Za-zÀ-ÿ]+")
#: Symbols that letters are hashed to: more of them give larger neighbourhoods, fewer more words to compare.
SYMBOLS = 4
#: Distinct words a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000
#: Weight of a symbol's place in a reduced word's number, and its inverse modulo 2 ** 64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 2**64)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often every run of letters stands in the texts, A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(WORDS.findall((text.as_py() or b"").lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def neighbourhoods(words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of every reduced word, and those of all reduced words at most one edit from it."""
    own, near = np.zeros(len(words), np.uint64), [np.empty(0, np.uint64)] * len(words)
    lengths = np.array([len(word) for word in words])
    symbols = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words[i] for i in rows).encode("utf-32-le"), np.uint32).reshape(len(rows), length)
        reduced = (letters.astype(np.uint64) * np.uint64(STEP) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)
        weights = np.cumprod(np.array([1] + [STEP] * length, np.uint64))
        parts = reduced * weights[:-1]
        before = np.concatenate([np.zeros((len(rows), 1), np.uint64), np.cumsum(parts, axis=1, dtype=np.uint64)], axis=1)
        whole = before[:, -1:]
        without = before[:, :-1] + (whole - before[:, 1:]) * np.uint64(BACK)
        replaced = (whole - parts)[:, :, None] + symbols * weights[:-1, None]
        longer = (before + (whole - before) * np.uint64(STEP))[:, :, None] + symbols * weights[:, None]
        every = np.concatenate([without, replaced.reshape(len(rows), -1), longer.reshape(len(rows), -1)], axis=1)
        every.sort(axis=1)
        fresh = np.diff(every, axis=1, prepend=every[:, :1] - np.uint64(1)) != 0
        own[rows] = whole[:, 0]
        for i, found in zip(rows, np.split(every[fresh], np.cumsum(fresh.sum(axis=1))[:-1])):
            near[i] = found
    return own, near


@F.arrow_udf(StructType().add("own", LongType()).add("near", ArrayType(LongType())))
def _reduced(words: pa.Array) -> pa.Array:
    own, near = neighbourhoods(words.to_pylist())
    flat = np.concatenate([*near, np.empty(0, np.uint64)]).view(np.int64)
    offsets = np.cumsum([0, *map(len, near)]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(own.view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                                      ["own", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for every two words that differ by one inserted, deleted or replaced letter."""
    reduced = words.withColumn("reduced", _reduced("word"))
    asked = reduced.select("word", F.explode("reduced.near").alias("number"))
    held = reduced.select(F.col("reduced.own").alias("number"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return (asked.join(held.hint("shuffle_hash"), "number")
            .where((F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "other", "other_n"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): where following the forms (word, root) ends.

    A form is at least twice as frequent as its word, so no path is longer than the bits
    of the highest frequency, and every round doubles the steps taken."""
    for _ in range(most.bit_length().bit_length()):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = materialize(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms


def group_variants(docs: DataFrame, shortest: int = 5, rarest: int = 3, text_col: str = "text") -> DataFrame:
    """Every word of the texts with its likely right form: (word, form, root, n, n_near, form_n).

    Words have at least ``shortest`` letters and stand at least ``rarest`` times in all
    texts (``n``).  ``n_near`` counts the words one edit apart; the most frequent of them,
    the first in code-point order of equal ones, is the ``form`` if it is at least twice as
    frequent as the word.  ``root`` is where following the forms ends, the word itself
    without one.  Null texts have no words; repeated rows count as often as they occur.
    """
    path = work_path(docs.sparkSession, "vocabulary")
    count_words(docs, text_col).where((F.length("word") >= shortest) & (F.col("n") >= rarest)).write.parquet(path)
    words = docs.sparkSession.read.parquet(path)
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= 2 * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")))
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")), most)
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
