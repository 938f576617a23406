"""Cut a corpus into shards of near-equal size by histogram sort.

Every document has a sort key: its text's hash, then its id's hash, then that of its
place in the table.  So copies of a text lie side by side, and even a text or a repeated
row that makes up much of the corpus can be cut.  Splitters are found by counting: the exact bytes below candidate keys are
summed across all partitions, the candidates around each wanted share are
refined, and counting stops when every splitter is within tolerance (Kale and
Solomonik, "Highly scalable parallel sorting").  Only then are the documents
exchanged, once.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_telemetry.session import work_path

#: Bits of a sort key; half from the text, half from the id and, at the end, the row.
KEY_BITS = 60
ROW_BITS = 10
#: Bits by which every round of counting narrows the candidate keys.
PROBE_BITS = 10
#: Bytes that one task should sort and number.
SLICE_BYTES = 16_000_000


def sort_key(text: Column, id_: Column) -> Column:
    """A non-negative number; equal texts share its upper half, equal rows all but the last bits."""
    half, key = KEY_BITS // 2, F.lit(0)
    for part, bits in ((text, half), (id_, half - ROW_BITS), (F.monotonically_increasing_id(), ROW_BITS)):
        key = F.shiftleft(key.cast("long"), bits).bitwiseOR(F.shiftrightunsigned(F.xxhash64(part), 64 - bits))
    return key


def splitters(rows: DataFrame, parts: int, tolerance: float = 0.005, copies_tolerance: float = 0.02) -> list[int]:
    """Keys that cut ``rows`` (key, size) into ``parts`` ranges of near-equal size.

    A splitter is done when the bytes below it miss the wanted sum by at most
    ``tolerance`` of a part; ``copies_tolerance`` is enough where only copies of
    one text are left to cut.  The driver sees one sum per candidate key of the
    ranges still open, never a row.
    """
    width, found, wanted, part = KEY_BITS, {}, {}, 0.0
    start_of = {0: 0}  # open key ranges and the exact bytes below each
    while len(found) < parts - 1:
        inside = rows if width == KEY_BITS else rows.where(F.shiftright("key", width).isin(list(start_of)))
        width -= PROBE_BITS
        sums = sorted(inside.groupBy(F.shiftright("key", width).alias("probe")).agg(F.sum("size")).collect())
        if not wanted:
            part = sum(size for _, size in sums) / parts
            wanted = {i: part * i for i in range(1, parts)}
            if not sums:
                return [0] * (parts - 1)
        below, opened = [], {}
        for probe, size in sums:
            parent = probe >> PROBE_BITS
            start = opened.get(parent, start_of[parent])
            below.append((start, probe, size))
            opened[parent] = start + size
        start_of, starts = {}, [start for start, _, _ in below]
        enough = part * (copies_tolerance if width == KEY_BITS // 2 else tolerance)
        for i in wanted.keys() - found.keys():
            start, probe, size = below[bisect_right(starts, wanted[i]) - 1]
            miss, edge = min((wanted[i] - start, probe), (abs(start + size - wanted[i]), probe + 1))
            if miss <= enough or not width:
                found[i] = edge << width
            else:
                start_of[probe] = start
    return [found[i] for i in range(1, parts)]


def range_number(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds))


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.005, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every row with its place: (doc, size, shard, slot).

    ``doc`` is the whole input row, whatever its columns are named.  ``size`` is
    the UTF-8 length of the text (a null text has none) plus 16 for its record.
    Shards from 0 hold near-equal bytes; slots count from 0 without a gap.
    Copies of a text share a shard unless that would set the sizes apart.  Null
    texts are copies of each other, and repeated rows each have a place.  The keyed rows
    are written first, so that counting and placing see the same ones.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 16
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), sort_key(F.col(text_col), F.col(id_col)).alias("key"),
                        size.alias("size"))
    path = work_path(docs.sparkSession, "keyed-documents")
    keyed.write.parquet(path)
    keyed = docs.sparkSession.read.schema(keyed.schema).parquet(path)
    sizes = keyed.select("key", "size")
    bounds = splitters(sizes, shards, tolerance)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # slots are numbered slice by slice; the id's bits deal out also the copies of one text
    slices = 4 + total // shards // SLICE_BYTES
    place = [range_number(F.col("key"), bounds).alias("shard"), (F.col("key") % slices).alias("slice")]
    counts = sizes.select(*place).groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("documents"))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key"))
    return (keyed.select("doc", "key", "size", *place).withColumn("number", number)
            .join(offsets, ["shard", "slice"])
            .select("doc", "size", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in forty shards of near-equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{tables}/documents.parquet"), shards=40)
    return placed.select("doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
