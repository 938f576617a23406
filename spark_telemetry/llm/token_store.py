"""Token ids on disk, found by document through a minimal perfect hash.

A store is a Parquet folder.  Each row is a block of documents in ascending
order of their ids: the token ids of all of them one after the other as raw
little-endian numbers, and an index from document id to its place among them.
The index is a minimal perfect hash in the manner of BBHash (Limasset et al.):
a key's bit in the first level where no other key falls on it, counted from the
start, is its slot.  It needs about three bits a key, holds no keys itself, and a
fingerprint in each slot tells a stored document from one that is not there.
Spark's own writer commits the files, so any store Spark can write to will do and
a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from spark_telemetry.session import work_path

#: Tokens after which a block of documents is closed; a longer document has a block of its own.
BLOCK_TOKENS = 2_000_000
#: Text pieces whose ids a task remembers before it drops those that came up once.
REMEMBERED = 1_000_000
#: Bytes of text cut into pieces at a time, so that a batch of long texts needs little memory.
BYTES_AT_ONCE = 4_000_000
#: New pieces that are encoded as one text.
PIECES_JOINED = 1_000
BLOCK_SCHEMA = ("part int, number int, first_id long, last_id long, documents array<long>, tokens long, "
                "level_bits array<int>, levels binary, prints binary, places binary, ends binary, width int, payload binary")

_FIRST = "\ud800"  # marks the piece a text begins with; no decoded text has this character
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SPACE_RUN = r" [\s\x0b\x1c-\x1f\x{85}\p{Z}]"


class _Numbers(dict):
    """Numbers pieces as they first come up; ``new`` has those whose ids aren't known yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of every piece.

    A byte-level tokenizer never joins characters across a space that stands
    between two words, and puts the space before the second.  Texts cut there
    give the same ids, and words come back often enough to look most of them up.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token is written with a character for every byte
        self.bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.tails = {t: vocabulary[t] for t in ".,"}
        self.numbers = _Numbers()
        self.ids = np.empty(0, np.uint32)
        self.starts, self.lengths, self.seen = (np.empty(0, np.int64) for _ in range(3))

    def forget(self) -> None:
        """Keep the pieces that came up again, unless they are over half of all."""
        kept = np.flatnonzero(self.seen > 1)
        if len(kept) > REMEMBERED // 2:
            kept = kept[:0]
        names, self.numbers = list(self.numbers), _Numbers()
        self.numbers.update(zip([names[i] for i in kept], range(len(kept))))
        self.ids, self.seen = self._ids(kept), self.seen[kept] // 2
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of pieces, one after the other."""
        lengths = self.lengths[numbers]
        return self.ids[np.repeat(self.starts[numbers] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]

    def _store(self, numbers: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.starts[numbers], self.lengths[numbers] = len(self.ids) + np.cumsum(lengths) - lengths, lengths
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def _tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids every piece has, and all of them.

        Pieces are encoded many at a time, as one text; the bytes behind the ids tell them apart."""
        texts = [p[1:] if p[:1] == _FIRST else " " + p for p in pieces]
        # white space at an end could join the next piece's
        own = [i for i, p in enumerate(pieces) if p[:1] == _FIRST or not p or p[0].isspace() or p[-1].isspace()]
        cuts = sorted({0, len(pieces), *own, *(i + 1 for i in own), *range(0, len(pieces), PIECES_JOINED)})
        joined = ["".join(texts[i:j]) for i, j in zip(cuts, cuts[1:])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int64)
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum([len(text.encode()) for text in texts]), "right")
        return np.diff(ends, prepend=0), ids

    def learn(self) -> None:
        """Find the ids of all new pieces.  A stop or comma behind a letter or digit is always a
        token of its own, so such a piece goes by the word before it, which may be new too."""
        new, known = self.numbers.new, len(self.lengths)
        stems = np.fromiter((self.numbers[p[:-1]] if p[-1:] in self.tails and p[-2:-1].isalnum() else -1 for p in new), np.int64)
        self.starts, self.lengths, self.seen = (np.concatenate([a, np.zeros(len(new), np.int64)])
                                                for a in (self.starts, self.lengths, self.seen))
        whole, tailed = np.flatnonzero(stems < 0), np.flatnonzero(stems >= 0)
        self._store(known + whole, *self._tokens([new[i] for i in whole]))
        lengths = self.lengths[stems[tailed]] + 1
        ids, last = np.empty(lengths.sum(), np.int64), np.zeros(lengths.sum(), bool)
        last[np.cumsum(lengths) - 1] = True
        ids[~last], ids[last] = self._ids(stems[tailed]), [self.tails[new[i][-1]] for i in tailed]
        self._store(known + tailed, lengths, ids)
        self.numbers.new = []

    def _encode(self, pieces: pa.ListArray) -> list[np.ndarray]:
        """The ids of every text, given as its pieces."""
        flat, offsets = pieces.flatten(), np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())])
        if len(self.numbers) > REMEMBERED:
            self.forget()
        coded = flat.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        numbers[offsets[:-1]] = [self.numbers[_FIRST + p] for p in flat.take(pa.array(offsets[:-1])).to_pylist()]
        if self.numbers.new:
            self.learn()
        self.seen += np.bincount(numbers, minlength=len(self.seen))
        return np.split(self._ids(numbers), np.concatenate([[0], np.cumsum(self.lengths[numbers])])[offsets[1:-1]])

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, in order; a null text has none."""
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *np.flatnonzero(np.diff(group)) + 1, len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            part = texts.slice(start, end - start)
            runs = pc.match_substring_regex(part, _SPACE_RUN)
            found = iter(self._encode(pc.split_pattern(part.filter(pc.invert(runs)), " "))) if not pc.all(runs).as_py() else iter(())
            odd = [_LONE_SPACE.split(text) for text in part.filter(runs).to_pylist()]
            others = iter(self._encode(pa.array(odd, pa.list_(pa.string()))) if odd else ())
            for run in runs.to_pylist():
                yield next(others if run else found)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    """One per Python process: later tasks find the pieces of earlier ones."""
    return PieceEncoder(tokenizer_file)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each key (the finalizer of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes in bits and all levels' bits for distinct ``keys``."""
    sizes, levels = [], []
    while len(keys):
        size = 2 * len(keys) + 1
        spots = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(spots, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[spots]]
    return sizes, np.concatenate(levels) if levels else np.empty(0, bool)


def slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of every key; for a key that was never stored, any slot or -1."""
    ranks, found, start = np.cumsum(bits) - bits, np.full(len(keys), -1), 0
    for level, size in enumerate(sizes):
        spots = start + (_mixed(keys, level) % np.uint64(size)).astype(np.int64)
        here = (found < 0) & bits[spots]
        found[here] = ranks[spots[here]]
        start += size
    return found


def _prints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1_000) >> np.uint64(32)).astype(np.uint32)


def _keys(ids: list[int | None]) -> np.ndarray:
    """Index keys of document ids; a null id goes by the smallest number."""
    return np.array([-2**63 if i is None else i for i in ids], np.int64)


def _block(part: int, number: int, ids: list[int | None], encoded: list[np.ndarray], width: int) -> dict:
    keys = _keys(ids)
    distinct, first = np.unique(keys, return_index=True)  # rows that repeat an id stand together
    sizes, bits = build_index(distinct)
    slot, places, prints = slots(distinct, sizes, bits), np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.uint32)
    places[slot], prints[slot] = first, _prints(distinct)
    payload = np.concatenate(encoded)
    return {"part": part, "number": number, "first_id": ids[0], "last_id": ids[-1], "documents": ids,
            "tokens": len(payload), "level_bits": sizes, "levels": np.packbits(bits).tobytes(), "prints": prints.tobytes(),
            "places": places.tobytes(), "ends": np.cumsum([len(e) for e in encoded]).astype("<i8").tobytes(),
            "width": width, "payload": payload.astype(f"<u{width}").tobytes()}


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every whole text, close it with ``end_id`` and write the store.

    A null text is empty and has the end id alone.  Documents stand in ascending
    order of their ids, null ids first; rows that repeat an id stand together.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives every task one core
        encoder = _encoder(tokenizer_file)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id) < 2**16 else 4
        part, number, size, ids, encoded = TaskContext.get().partitionId(), 0, 0, [], []
        schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                            ("documents", pa.list_(pa.int64())), ("tokens", pa.int64()), ("level_bits", pa.list_(pa.int32())),
                            ("levels", pa.binary()), ("prints", pa.binary()), ("places", pa.binary()), ("ends", pa.binary()),
                            ("width", pa.int32()), ("payload", pa.binary())])
        for batch in batches:
            for id_, found in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids.append(id_)
                encoded.append(np.append(found, np.uint32(end_id)).astype(f"<u{width}"))
                size += len(encoded[-1])
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([_block(part, number, ids, encoded, width)], schema)
                    number, size, ids, encoded = number + 1, 0, [], []
        if ids:
            yield pa.RecordBatch.from_pylist([_block(part, number, ids, encoded, width)], schema)

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path))


def _found(block: dict, ids: list[int | None]) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(id, tokens before it in the block, its token ids) of the asked documents that the block holds."""
    if not ids:
        return
    keys, bits = _keys(ids), np.unpackbits(np.frombuffer(block["levels"], np.uint8)).astype(bool)
    prints, places = np.frombuffer(block["prints"], np.uint32), np.frombuffer(block["places"], np.uint32)
    slot = slots(keys, block["level_bits"], bits)
    held = (slot >= 0) & (prints[slot] == _prints(keys))
    payload, ends = np.frombuffer(block["payload"], f"<u{block['width']}"), np.frombuffer(block["ends"], "<i8")
    for id_, place in zip(np.array(ids, object)[held], places[slot[held]].tolist()):
        while place < len(ends) and block["documents"][place] == id_:
            start = int(ends[place - 1]) if place else 0
            yield id_, start, payload[start:ends[place]]
            place += 1


def read_tokens(spark: SparkSession, path: str, ids: list[int] | None = None) -> DataFrame:
    """Token ids of documents: (part, number, id, start, n_tokens, ids_crc32, ids).

    With ``ids``, only blocks whose range can hold one of them are read.  Each
    document is looked up in its block's index; an id that isn't stored has no
    row.  ``start`` counts from the block's beginning; ``ids`` are little-endian
    unsigned 32-bit numbers.
    """
    blocks = spark.read.parquet(path)
    if ids is not None:
        inside = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in ids]
        blocks = blocks.where(F.greatest(*inside, F.lit(False), F.lit(False)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                asked = ids if ids is not None else list(dict.fromkeys(block["documents"]))
                rows = [(id_, start, len(found), found.astype("<u4").tobytes()) for id_, start, found in _found(block, asked)]
                for at in range(0, len(rows), 1_000):
                    own, starts, counts, payloads = map(list, zip(*rows[at:at + 1_000]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block["part"]] * len(own), pa.int32()), pa.array([block["number"]] * len(own), pa.int32()),
                         pa.array(own, pa.int64()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                         pa.array(map(crc32, payloads), pa.int64()), pa.array(payloads, pa.binary())],
                        ["part", "number", "id", "start", "n_tokens", "ids_crc32", "ids"])

    return blocks.mapInArrow(look_up, "part int, number int, id long, start long, n_tokens long, ids_crc32 long, ids binary")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, number, before): tokens stored before each block."""
    blocks = spark.read.parquet(path).select("part", "number", "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("own"))
    parts = parts.select("part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.withColumn("own_before", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(parts, "part")
            .select("part", "number", (F.col("parts_before") + F.col("own_before")).alias("before")))


def document_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the byte-level ids of every document and report what the files hold.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR."""
    path = work_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer)
    return (read_tokens(spark, path).drop("ids").join(block_starts(spark, path), ["part", "number"])
            .select(F.col("id").alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))
