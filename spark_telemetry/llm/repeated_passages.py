"""Remove passages that an earlier document already has, by level-wise doubling.

A window of words can only repeat if half of it does.  So windows of half the length
come first, and only those that stand in several documents are extended to the whole
length.  One half window stands for its neighbours: of all that lie within a window the
one with the lowest hash is taken, which is the same one in every copy (winnowing,
Schleimer, Wilkerson and Aiken).  Successive windows with the same half window form a run.

A surviving run whose whole stretch of words an earlier document has is settled at once,
which spares nearly all the work on copies.  Only in the others, at the edges of what
repeats and in the first copy, is every window compared by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_telemetry.session import work_path

#: Bytes of a text whose words are hashed together.
BYTES_AT_ONCE = 1_000_000
BASE = 0x9E3779B97F4A7C15
_SPACE = re.compile(rb"[ \t-\r]")


@lru_cache(maxsize=64)
def _powers(bits: int, base: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, for 2 ** bits exponents."""
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every pair of a start and an end."""
    bits = max(len(values), 1).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(bits, BASE)[:len(values)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(bits, pow(BASE, -1, 2**64))[starts]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word of a UTF-8 text; words are cut at ASCII white space."""
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        cut = _SPACE.search(text, at + BYTES_AT_ONCE) if len(text) - at > BYTES_AT_ONCE else None
        end = cut.start() if cut else len(text)
        data = np.frombuffer(text, np.uint8, end - at, at)
        inside = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        found.append(_stretches(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2]))
        at = end
    return np.concatenate(found)


def _lowest(values: np.ndarray, reach: int) -> np.ndarray:
    """Place of the lowest of every ``reach`` successive values, the first of equal ones."""
    at, size = np.arange(len(values)), 1
    while size < reach:
        step = min(size, reach - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        size += step
    return at


def window_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, hash of their half window, hash of all their words) of every run."""
    half = (window + 1) // 2
    if len(words) < window:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    starts = np.arange(len(words) - half + 1)
    halves = _stretches(words, starts, starts + half)
    lowest = _lowest(halves, window - half + 1)
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    many = np.diff(first, append=len(lowest))
    return first, many, halves[lowest[first]], _stretches(words, first, first + many + window - 1)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    """(id, digest, text) of every row; the columns are in this order."""
    return zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), (t.as_py() for t in batch.column(2).cast(pa.binary())))


def _rows(found: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    """One batch of (id, digest, arrays of equal length) per text; 64-bit hashes become signed."""
    counts = [len(arrays[0]) for _, _, arrays in found]
    own = [np.repeat(np.array([row[i] for row in found], np.int64), counts) for i in (0, 1)]
    others = [np.concatenate(arrays).view(np.int64) if found else np.empty(0, np.int64)
              for arrays in (zip(*[arrays for _, _, arrays in found]) if found else [()] * (len(names) - 2))]
    return pa.RecordBatch.from_arrays([pa.array(a.astype(k.to_pandas_dtype())) for a, k in zip([*own, *others], kinds)], names)


def _find_runs(texts: DataFrame, window: int) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(id_, digest, window_runs(word_hashes(text), window)) for id_, digest, text in _texts(batch)]
            yield _rows(found, ["id", "digest", "first", "many", "half", "stretch"],
                        [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()])

    return texts.mapInArrow(runs, "id long, digest long, first int, many int, half long, stretch long")


def _find_windows(joined: DataFrame, window: int) -> DataFrame:
    """Every window of the runs in ``open``: (id, digest, at, hash)."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for (id_, digest, text), runs in zip(_texts(batch), batch.column(3).to_pylist()):
                words = word_hashes(text)
                at = np.unique(np.concatenate([np.arange(r["first"], r["first"] + r["many"]) for r in runs]))
                found.append((id_, digest, (at, _stretches(words, at, at + window))))
            yield _rows(found, ["id", "digest", "at", "hash"], [pa.int64(), pa.int64(), pa.int32(), pa.int64()])

    return joined.mapInArrow(windows, "id long, digest long, at int, hash long")


def _remover(window: int):
    @F.arrow_udf("struct<n_words long, n_removed long, kept string>")
    def remove(texts: pa.Array, settled: pa.Array, single: pa.Array) -> pa.Array:
        found = []
        for text, runs, places in zip(texts.cast(pa.binary()), settled, single):
            words = (text.as_py() or b"").split()
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py() or ():
                change[run["first"]] += 1
                change[run["first"] + run["many"] + window - 1] -= 1
            for at in places.as_py() or ():
                change[at] += 1
                change[at + window] -= 1
            kept = np.cumsum(change[:-1]) == 0
            left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
            found.append({"n_words": len(words), "n_removed": len(words) - len(left), "kept": b" ".join(left).decode()})
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return remove


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row as (doc, n_words, n_removed, kept): its text without the words that earlier documents have.

    ``doc`` is the whole input row, whatever its columns are named.  A word goes if a
    window of ``window`` words that covers it also stands in a document with a smaller
    id; windows are judged on the texts as given.  ``kept`` has the other words, joined
    by one space.  A null text has no words.  A null id counts as the smallest.  Rows that
    share an id don't count as earlier than each other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    path = work_path(spark, "window-runs")
    _find_runs(rows.select("id", "digest", "text"), window).write.parquet(f"{path}/all")
    runs = spark.read.parquet(f"{path}/all")
    repeated = runs.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("half")
    runs.join(repeated, "half").drop("half").write.parquet(f"{path}/repeated")
    runs = spark.read.parquet(f"{path}/repeated")
    known = runs.groupBy("stretch").agg(F.min("id").alias("low"))
    run = F.struct("first", "many")
    of_text = (runs.join(known, "stretch").groupBy("id", "digest")
               .agg(F.collect_list(F.when(F.col("low") < F.col("id"), run)).alias("settled"),
                    F.collect_list(F.when(F.col("low") == F.col("id"), run)).alias("open")))
    joined = rows.join(of_text, ["id", "digest"], "left")
    _find_windows(joined.where(F.size("open") > 0).select("id", "digest", "text", "open"), window).write.parquet(f"{path}/single")
    windows = spark.read.parquet(f"{path}/single")
    first = windows.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("hash", "low")
    single = windows.join(first, "hash").where("low < id").groupBy("id", "digest").agg(F.collect_set("at").alias("single"))
    return (joined.join(single, ["id", "digest"], "left")
            .select("doc", _remover(window)("text", "settled", "single").alias("found")).select("doc", "found.*"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, those that repeat 50-word passages of earlier documents, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
