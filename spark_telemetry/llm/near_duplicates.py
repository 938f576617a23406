"""SimHash near-duplicate groups found with covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint: bit i is set when more than half of its
word shingles have bit i set in their hash.  Two texts are linked when their
fingerprints differ in at most ``radius`` bits, and a group is everything that
can be reached over links.

Links are found without comparing all pairs and without missing any.  Each bit
position gets a non-zero label of ``radius + 1`` bits; the mask of a table keeps
the positions whose label has odd parity with the table's number.  For up to
``radius`` differing positions some table masks all of them out (Pagh,
"Locality-sensitive hashing without false negatives"), so such a pair shares
that table's key.  A key with very many fingerprints is divided again by masks
over the bits the key leaves open, until few can be left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_telemetry.llm.components import components
from spark_telemetry.operators.common import materialize

BITS = 64
#: Keys with more fingerprints than this are divided by further masks.
CROWDED = 256
#: Shingles hashed at a time, so that a very long text needs little memory.
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned number; zero if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + size - 1]
        hashes = b"".join([xxhash.xxh64_digest(s, 42)
                           for s in map(b" ".join, zip(*(part[i:] for i in range(size))))])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column (signed 64-bit).  A-Z are lower-cased, words end at
    ASCII white space; a null text has no words."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())),
                            np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(text)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions: for any ``radius`` of the positions,
    one of the masks keeps none of them."""
    labels = {p: i % (2 ** (radius + 1) - 1) + 1 for i, p in enumerate(positions)}
    return [sum(1 << p for p, label in labels.items() if (label & table).bit_count() % 2)
            for table in range(1, 2 ** (radius + 1))]


def _divided(mask: int, radius: int) -> list[int]:
    """The masks that divide a key of ``mask`` further."""
    free = [p for p in range(BITS) if not mask >> p & 1]
    return [mask | extra for extra in covering_masks(free, radius)]


def _keys(fingerprints: DataFrame, radius: int) -> DataFrame:
    """One row (mask, key, fp) per fingerprint and mask.  Rows that come with a
    mask are divided by the masks that refine it."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finer = {}
        for batch in batches:
            masks, fps = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for mask in np.unique(masks):
                own = fps[masks == mask]
                if mask not in finer:
                    finer[mask] = np.array(_divided(int(mask) % 2**64, radius), np.uint64).view(np.int64)
                for m in finer[mask]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), m)), pa.array(own & m), pa.array(own)], ["mask", "key", "fp"])

    return fingerprints.select("mask", "fp").mapInArrow(expand, "mask long, key long, fp long")


def _local_roots(keys: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, smaller fingerprint of its connected part) among rows sorted by key."""
    n, step, ones, twos = len(fps), 1, [], []
    while step < n:
        same = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(same):
            break
        near = same[np.bitwise_count((fps[same] ^ fps[same + step]).view(np.uint64)) <= radius]
        ones.append(near)
        twos.append(near + step)
        step += 1
    if not ones:
        return fps[:0], fps[:0]
    one, two = np.concatenate(ones), np.concatenate(twos)
    root = np.arange(n)
    while True:
        low = np.minimum(root[one], root[two])
        before = root.copy()
        np.minimum.at(root, one, low)
        np.minimum.at(root, two, low)
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(n))
    return fps[linked], fps[root[linked]]


def _links_within_keys(rows: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints that share a key.  Rows arrive sorted by key;
    a key that a batch cuts waits for the next batch."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], 1)
            if not rows.shape[1]:
                continue
            change = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0))
            whole = change[-1] + 1 if len(change) else 0
            yield links(rows[:, :whole])
            rest = rows[:, whole:]
        yield links(rest)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[0], np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(0))]) if rows.shape[1] else rows[0]
        one, two = _local_roots(starts, rows[2], radius)
        return pa.RecordBatch.from_arrays([pa.array(one), pa.array(two)], ["a", "b"])

    return (rows.select("mask", "key", "fp").repartition("mask", "key").sortWithinPartitions("mask", "key", "fp")
            .mapInArrow(compare, "a long, b long"))


def near_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fp``) with
    at most ``radius`` differing bits.  Pairs already connected through others
    of their key are left out; no connection is."""
    rows, links = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fp"), None
    while True:
        rows = _keys(rows, radius)
        shared = rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        rows = materialize(rows.join(shared, ["mask", "key"]))
        found = _links_within_keys(rows.where(F.col("members") <= CROWDED), radius)
        links = found if links is None else links.unionByName(found)
        rows = rows.where(F.col("members") > CROWDED)
        if rows.isEmpty():
            return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id, text_hash, fp, root, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id among the documents that can be reached
    over links, the document itself included; ``root`` is the smallest
    fingerprint there.  Texts without a word, null texts among them, share
    fingerprint zero and are linked like any other.  Repeated rows stay; a null
    id never names a group unless all its ids are null.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                                     simhash(F.col(text_col), shingle_words).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("id")))
    roots = components(near_links(distinct.select("fp"), radius))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "id", F.coalesce("root", "fp").alias("root")))
    names = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = rooted.drop("id").join(names, "root")
    return prints.join(groups, "fp").select("id", "text_hash", "fp", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep one document of every near-duplicate group: that with the smallest
    id (null ids last; among rows with that id, the one with the smallest text
    hash).  All columns are kept as they are."""
    kept = (near_duplicate_groups(docs, shingle_words, radius, id_col, text_col)
            .groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first"))
            .select(F.col("first.id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")).distinct())
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"),
                        F.xxhash64(F.col(text_col)).alias("text_hash"))
    return (keyed.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")),
                       "left_semi")
            .dropDuplicates(["id", "text_hash"]).select("doc.*"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word
    shingles, at most three differing bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=3, radius=3)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")
