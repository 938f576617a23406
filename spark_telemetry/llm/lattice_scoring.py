"""Log probability of whole texts under a subword lattice model.

A text is a sequence of words and an end.  A word's probability is the sum over
all ways to put it together: from the pieces of an existing subword vocabulary,
each weighing what training words say it should, and as one whole piece if the
word was seen in training.  The sum over all segmentations comes from a forward
recursion in log space.  No piece spans two words, so the words' marginals
multiply to that of the text.

The corpus is read once.  Tasks number the words they meet block by block, so
that the corpus-wide word table is joined with one row per block and word, not
with every occurrence, and no frequent word gathers in one task.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_telemetry.operators.common import materialize
from spark_telemetry.session import work_path

#: A block is closed once it has numbered so many distinct words, or holds so many.
BLOCK_WORDS, BLOCK_TOKENS = 200_000, 4_000_000
#: Count that every piece of the vocabulary starts with.
PIECE_PRIOR = 0.1


def vocabulary(tokenizer_file: str) -> dict[str, bytes]:
    """The pieces of a byte-level vocabulary as the bytes they stand for.

    Printable bytes stand for themselves in such a file; the others are numbered
    from code point 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    return {p: bytes(byte_of[c] for c in p) for p in pieces if all(c in byte_of for c in p)}


def log_marginal(word: bytes, scores: dict[bytes, float], longest: int) -> float:
    """Natural log of the summed probability of all segmentations of ``word``."""
    reached = [0.0]
    for end in range(1, len(word) + 1):
        arcs = [reached[start] + scores[piece] for start in range(max(0, end - longest), end)
                if (piece := word[start:end]) in scores]
        top = max(arcs)
        reached.append(top if len(arcs) == 1 else top + math.log(sum([math.exp(a - top) for a in arcs])))
    return reached[-1]


def _numbered_blocks(docs: DataFrame, path: str) -> None:
    """Write the corpus as word numbers: a row per document with its distinct
    words and their repeats, and a row per block with its words and how often
    training documents use them."""
    schema = pa.schema([("block", pa.int64()), ("id", pa.int64()), ("held_out", pa.bool_()), ("words", pa.binary()),
                        ("repeats", pa.binary()), ("spelled", pa.list_(pa.binary())), ("trained", pa.list_(pa.int64()))])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = TaskContext.get().partitionId(), 0
        numbers, trained, tokens = defaultdict(), [], 0
        numbers.default_factory = numbers.__len__

        def close() -> pa.RecordBatch:
            uses = np.zeros(len(numbers), np.int64)
            for words, repeats in trained:
                uses[words] += repeats
            return pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + blocks]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.bool_()), pa.nulls(1, pa.binary()),
                 pa.nulls(1, pa.binary()), pa.array([list(numbers)], pa.list_(pa.binary())),
                 pa.array([uses], pa.list_(pa.int64()))], schema=schema)

        for batch in batches:
            ids, held_out, texts = batch.column(0), batch.column(1), batch.column(2).cast(pa.binary())
            rows = []
            for i, text in enumerate(texts):
                own = np.fromiter(map(numbers.__getitem__, (text.as_py() or b"").lower().split()), np.int32)
                words, repeats = np.unique(own, return_counts=True)
                repeats = repeats.astype(np.int32)
                rows.append(((part << 32) + blocks, ids[i].as_py(), held_out[i].as_py(), words.tobytes(), repeats.tobytes(),
                             None, None))
                if not rows[-1][2]:
                    trained.append((words, repeats))
                tokens += len(own)
                if len(numbers) >= BLOCK_WORDS or tokens >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    yield close()
                    numbers.clear()
                    trained, tokens, blocks, rows = [], 0, blocks + 1, []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if numbers:
            yield close()

    (docs.select("id", "held_out", "text")
     .mapInArrow(number, "block long, id long, held_out boolean, words binary, repeats binary, spelled array<binary>, "
                         "trained array<long>")
     .write.option("compression", "zstd").parquet(path))


def piece_scores(words: DataFrame, tokenizer_file: str) -> tuple[dict[bytes, float], float]:
    """Log weight of every piece of the vocabulary, and of the end of a word.

    Weights follow how often the distinct training words (column ``word``) are
    written with a piece.  A word goes on after a piece as often as it does
    there, so the probabilities of all words sum to one.  The driver gets one
    count per piece of the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives every task one core
        tokenizer, used = Tokenizer.from_file(tokenizer_file), Counter()
        for batch in batches:
            spelled = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            for at in range(0, len(spelled), 1_000):
                for encoding in tokenizer.encode_batch(spelled[at:at + 1_000], add_special_tokens=False):
                    used.update(encoding.tokens)
            used[""] += len(spelled)
        yield pa.RecordBatch.from_arrays([pa.array(list(used), pa.string()), pa.array(list(used.values()), pa.int64())],
                                         ["piece", "uses"])

    counts = words.select("word").mapInArrow(count, "piece string, uses long").groupBy("piece").agg(F.sum("uses"))
    uses = dict(counts.collect())
    stop = (uses.pop("", 0) + 1) / (sum(uses.values()) + 2)
    pieces = {spelled: uses.get(piece, 0) + PIECE_PRIOR for piece, spelled in vocabulary(tokenizer_file).items()}
    total = sum(pieces.values())
    return {piece: math.log(count / total * (1 - stop)) for piece, count in pieces.items()}, math.log(stop / (1 - stop))


def score_texts(docs: DataFrame, held_out: Column, tokenizer_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every whole text; learn from the rows for which ``held_out`` is not true.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    A-Z are lower-cased, words end at ASCII white space, and every text closes
    with one end token; a null text has that token alone.  ``base_score`` is the
    log10 probability under word counts plus one.  A word seen in training
    shares its probability with its spellings as new word types have shared the
    training tokens.  Repeated rows are scored, and learned from, one by one.
    """
    path = work_path(docs.sparkSession, "numbered-words")
    marked = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col(text_col).alias("text"))
    _numbered_blocks(marked, path)
    texts, blocks = docs.sparkSession.read.parquet(path), docs.sparkSession.read.parquet(path)
    texts = texts.where("words is not null").select("block", "id", "held_out", "words", "repeats")
    spelled = (blocks.where("spelled is not null")
               .select("block", F.posexplode(F.arrays_zip("spelled", "trained")).alias("number", "entry"))
               .select("block", "number", F.col("entry.spelled").alias("word"), F.col("entry.trained").alias("uses")))
    words = materialize(spelled.groupBy("word").agg(F.sum("uses").alias("uses")))
    ends = texts.where(~F.col("held_out")).count()
    word_tokens, word_types = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count_if(F.col("uses") > 0)).first()
    tokens, types = word_tokens + ends, word_types + (ends > 0)
    scores, closing = piece_scores(words.where("uses > 0"), tokenizer_file)
    longest = max(map(len, scores))
    new = types / (tokens + types) if tokens else 1.0  # how often a token is a word not met before

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column(1).to_numpy()
            lattice = np.fromiter((log_marginal(w, scores, longest) for w in batch.column(0).to_pylist()), float, len(seen))
            with np.errstate(divide="ignore"):
                whole = np.log(seen * ((1 - new) / max(tokens, 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.logaddexp(whole, math.log(new) + closing + lattice) / math.log(10))],
                                             ["word", "uses", "model"])

    known = words.mapInArrow(spell, "word binary, uses long, model double")
    per_block = spelled.drop("uses").join(known, "word").select("block", "number", "uses", "model")
    end_score = math.log10((1 - new) * ends / max(tokens, 1) + new / (len(scores) + 1))

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        number = words["number"].to_numpy()
        uses, model = np.empty(len(number), np.int64), np.empty(len(number))
        uses[number], model[number] = words["uses"].to_numpy(), words["model"].to_numpy()
        base, scored = np.log10(uses + 1), []
        for own, repeats in zip(texts["words"], texts["repeats"]):
            own, repeats = np.frombuffer(own.as_py(), np.int32), np.frombuffer(repeats.as_py(), np.int32)
            count = int(repeats.sum()) + 1
            scored.append((count, int(repeats[uses[own] > 0].sum()) + (ends > 0),
                           float(repeats @ base[own]) + math.log10(ends + 1) - count * math.log10(tokens + types + 1),
                           float(repeats @ model[own]) + end_score))
        counts, knowns, bases, models = zip(*scored) if scored else ((), (), (), ())
        return pa.table({"id": texts["id"], "held_out": texts["held_out"], "n_tokens": pa.array(counts, pa.int64()),
                         "n_known": pa.array(knowns, pa.int64()), "train_tokens": pa.array([tokens] * len(counts), pa.int64()),
                         "base_score": pa.array(bases, pa.float64()), "score": pa.array(models, pa.float64())})

    return texts.groupBy("block").cogroup(per_block.groupBy("block")).applyInArrow(
        add_up, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents; every seventh or so, by a checksum of its id, is held out.

    The vocabulary's folder defaults to the environment variable TOKENIZER_DIR."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (score_texts(spark.read.parquet(f"{tables}/documents.parquet"), held_out, tokenizer)
            .withColumnRenamed("id", "doc_id"))
