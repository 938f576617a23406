"""Benchmark items in training texts: BM25 retrieval, then a check of the words.

Test items are indexed by word, scored by BM25 and scaled so that an item's own
text scores 1.  Every passage of every text is a query.  Items that reach the
threshold are found with block-max WAND (Ding and Suel): blocks of items are skipped
where the best that a passage's words could add stays below it (the "live blocks" of
Dimopoulos, Nepomnyachiy and Suel), and pivots skip items in the others.  A hit counts
if the passage also holds the item's words, both of its first half, the question, and of
its second, the answer, within a stretch little longer than the item: in the item's order, whatever stands between them, or in unbroken
five-word runs, whatever their order.  A changed word so costs one word.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

#: Items that one index holds; a larger benchmark is searched index by index.
ITEMS_AT_ONCE = 20_000
BLOCK_ITEMS = 4
#: Passages of one text whose bounds are added up together.
PASSAGES_AT_ONCE = 1_000
K1, B = 1.2, 0.75
#: Words of a run that counts wherever it stands.
RUN = 5
#: Lower-cases A-Z and turns ASCII punctuation into white space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def words_in_order(words: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit of an integer standing for each of ``words``."""
    places: dict[bytes, int] = defaultdict(int)
    for at, word in enumerate(words):
        places[word] |= 1 << at
    every = left = (1 << len(words)) - 1
    for word in passage:
        if word in places:
            met = left & places[word]
            left = (left + met | left - met) & every
    return len(words) - left.bit_count()


def words_in_runs(words: list[bytes], passage: bytes) -> list[bool]:
    """Which words stand in a run of RUN words that the passage holds; fewer words are one run."""
    held = [False] * len(words)
    for at in range(max(1, len(words) - RUN + 1)):
        if b" " + b" ".join(words[at:at + RUN]) + b" " in passage:
            held[at:at + RUN] = [True] * len(words[at:at + RUN])
    return held


class ItemIndex:
    """Inverted index over (item id, text), its lists cut into blocks of item numbers.

    Items are numbered by length, so that those of a block are alike and the best
    score a word gives to any of them says much.  ``first`` tells where a word's
    entries begin in ``block`` and ``best``; ``lists`` holds its (item, score) pairs by block.
    If the items are part of a larger ``benchmark``, that gives its number of items, their mean
    length and the number of items that hold each word.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float = 0.7, overlap: float = 0.8,
                 benchmark: tuple[int, float, dict[bytes, int]] | None = None):
        self.threshold, self.overlap = threshold, overlap
        split = [(i, plain_words(text.encode())) for i, text in items if text]
        self.items = sorted(((i, words) for i, words in split if words), key=lambda item: len(item[1]))
        counts = [Counter(words) for _, words in self.items]
        total, mean, seen = benchmark or (len(counts), sum(len(words) for _, words in self.items) / max(len(counts), 1),
                                          Counter(word for count in counts for word in count))
        self.numbers = {word: number for number, word in enumerate(seen)}
        self.own = [np.array([self.numbers[word] for word in count]) for count in counts]
        self.lists: list[dict[int, list[tuple[int, float]]]] = [defaultdict(list) for _ in seen]
        for item, count in enumerate(counts):
            norm = K1 * (1 - B + B * count.total() / mean)
            scores = {w: math.log(1 + (total - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                      for w, n in count.items()}
            whole = sum(scores.values())
            for word, score in scores.items():
                self.lists[self.numbers[word]][item // BLOCK_ITEMS].append((item, score / whole))
        self.first = np.cumsum([0, *map(len, self.lists)])
        self.block = np.array([block for blocks in self.lists for block in blocks], np.int64)
        self.best = np.array([max(score for _, score in pairs) for blocks in self.lists for pairs in blocks.values()])
        self.stride = max((len(words) for _, words in self.items), default=1)

    def live_blocks(self, known: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, block) wherever the best scores of a passage's words add up to the threshold.

        ``known`` has the number of every word of a text, -1 for those of no item.
        Passage p is two strides long and begins at stride p, so every item fits into one."""
        words, blocks = len(self.lists), -(-len(self.items) // BLOCK_ITEMS)
        for start in range(0, len(known), PASSAGES_AT_ONCE * self.stride):
            part = known[start:start + (PASSAGES_AT_ONCE + 1) * self.stride]
            at = np.flatnonzero(part >= 0)
            here = at // self.stride
            held = np.unique(np.concatenate([here * words + part[at], ((here - 1) * words + part[at])[here > 0]]))
            passage, word = np.divmod(held[held < PASSAGES_AT_ONCE * words], words)
            sizes = self.first[word + 1] - self.first[word]
            entries = np.arange(sizes.sum()) + np.repeat(self.first[word] - np.cumsum(sizes) + sizes, sizes)
            bounds = np.bincount(np.repeat(passage * blocks, sizes) + self.block[entries], self.best[entries])
            for live in np.flatnonzero(bounds >= self.threshold - 1e-9).tolist():
                yield start // self.stride + live // blocks, live % blocks

    def retrieve(self, words: set[int], block: int) -> Iterator[tuple[int, float]]:
        """Items (number, score) of a block that the words of a passage bring to the threshold."""
        enough = self.threshold - 1e-9
        lists = [self.lists[w][block] for w in words if block in self.lists[w]]
        cursors = [[pairs[0][0], max(score for _, score in pairs), 0, pairs] for pairs in lists]
        while cursors:
            cursors.sort(key=itemgetter(0))
            bounds = accumulate(cursor[1] for cursor in cursors)
            pivot = next((cursor[0] for cursor, bound in zip(cursors, bounds) if bound >= enough), None)
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                score = sum(pairs[at][1] for item, _, at, pairs in cursors if item == pivot)
                if score >= enough:
                    yield pivot, score
                pivot += 1
            for cursor in cursors:  # no item before the pivot can reach the threshold
                if cursor[0] >= pivot:
                    break
                cursor[2] = bisect_left(cursor[3], (pivot,), cursor[2])
                cursor[0] = cursor[3][cursor[2]][0] if cursor[2] < len(cursor[3]) else -1
            cursors = [cursor for cursor in cursors if cursor[0] >= 0]

    def held_share(self, item: int, passage: list[bytes], joined: bytes) -> float:
        """Share of an item's words that a passage holds; 0 if one of its halves has too few."""
        words = self.items[item][1]
        half, held, total = (len(words) + 1) // 2, words_in_runs(words, joined), 0
        for part, in_runs in ((words[:half], sum(held[:half])), (words[half:], sum(held[half:]))):
            found = in_runs if in_runs == len(part) else max(in_runs, words_in_order(part, passage))
            if found < self.overlap * len(part):
                return 0.0
            total += found
        return total / len(words)

    def best_share(self, item: int, words: list[bytes], known: np.ndarray) -> float:
        """The highest share of an item's words in any stretch of a passage a quarter longer than the item.

        Stretches begin at a word of the item and hold enough of its words; those that begin
        within the spare quarter of the one before are covered by it."""
        length = len(self.items[item][1])
        spare = max(2, length // 4)
        own = np.isin(known, self.own[item])
        sums = np.concatenate([[0], np.cumsum(own)])
        ends = np.minimum(np.arange(len(own)) + length + spare, len(own))
        share, free = 0.0, 0
        for start in np.flatnonzero(own & (sums[ends] - sums[:-1] >= self.overlap * length - 1e-9)).tolist():
            if start >= free and share < 1:
                part = words[start:start + length + spare]
                share, free = max(share, self.held_share(item, part, b" " + b" ".join(part) + b" ")), start + spare // 2 + 1
        return share

    def search(self, text: bytes) -> dict[int, tuple[float, float]]:
        """Verified items of one text: number -> (BM25 score, share of the item's words)."""
        words, found = plain_words(text), {}
        known = np.array([self.numbers.get(word, -1) for word in words], np.int64)
        for passage, blocks in groupby(self.live_blocks(known), itemgetter(0)):
            place = slice(passage * self.stride, (passage + 2) * self.stride)
            held_words = set(known[place].tolist()) - {-1}
            for item, score in chain.from_iterable(self.retrieve(held_words, block) for _, block in blocks):
                if share := self.best_share(item, words[place], known[place]):
                    found[item] = max(found.get(item, (0.0, 0.0)), (score, share))
        return found


@F.arrow_udf(ArrayType(BinaryType()))
def _item_words(texts: pa.Array) -> pa.Array:
    return pa.array([plain_words(text.as_py() or b"") for text in texts.cast(pa.binary())], pa.list_(pa.binary()))


def item_indexes(items: DataFrame, threshold: float, overlap: float, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    """Indexes over at most about ITEMS_AT_ONCE items each, all with the word counts of the whole benchmark."""
    parts = -(-items.count() // ITEMS_AT_ONCE)
    if parts == 1:
        yield ItemIndex(sorted(map(tuple, items.select(id_col, text_col).collect()), key=repr), threshold, overlap)
    if parts < 2:
        return
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).alias("part"))
    split = rows.withColumn("words", _item_words("text")).where(F.size("words") > 0)
    total, mean = split.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    seen = (split.select("part", F.explode(F.array_distinct("words")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("items"), F.collect_set("part").alias("parts")).persist())
    for part in range(parts):
        own = rows.where(F.col("part") == part).select("id", "text").collect()
        counts = {bytes(r.word): r["items"] for r in seen.where(F.array_contains("parts", F.lit(part).cast("long"))).collect()}
        yield ItemIndex(sorted(map(tuple, own), key=repr), threshold, overlap, (total, mean, counts))
    seen.unpersist()


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items in whole texts: (id, item, score, overlap), one row per row of ``docs`` and item.

    Null texts and items without a word match nothing; repeated rows each have their rows.
    """
    found = docs.sparkSession.createDataFrame([], "id long, item long, score double, overlap double")
    for index in item_indexes(items, threshold, overlap, item_col, item_text_col):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()))
                rows = [(id_, index.items[item][0], *scores) for id_, text in texts
                        for item, scores in index.search(text.as_py() or b"").items()]
                ids, numbers, scores, shares = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()),
                                                  pa.array(scores, pa.float64()), pa.array(shares, pa.float64())],
                                                 ["id", "item", "score", "overlap"])

        found = found.unionByName(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                                  .mapInArrow(search, "id long, item long, score double, overlap double"))
    return found


def _is_clean(index: ItemIndex):
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([not index.search(text.as_py() or b"") for text in texts.cast(pa.binary())], pa.bool_())

    return clean


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark item, columns unchanged."""
    for index in item_indexes(items, threshold, overlap, item_col, item_text_col):
        docs = docs.where(_is_clean(index)(F.col(text_col)))
    return docs


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    found = find_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "score", "overlap")
