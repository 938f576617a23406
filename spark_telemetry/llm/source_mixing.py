"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words.  Each of its documents is expected
``target / source size`` times in the mix; the expectations are added up along
the source's documents, shifted by one random offset per source, and a document
is emitted once for every whole number its stretch of the sum crosses.  The
copies of a document are therefore its expectation rounded down or up.  Documents
are lined up by size, so that documents taken and left are alike in size and the
words taken come near the target.

The running sum needs no single task per source: a source is cut into blocks of
documents alike in size, the block counts are added up, and a window numbers the
documents of one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts into which the documents of one source and size class are divided, so
#: that a source with a large share of all documents is numbered in many tasks.
SLICES = 64


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table (source, source_size) with one row per source.

    Sources in code point order, null last, weigh ``weights``, repeating, and
    share ``share`` times all words.  No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight until none is
    above.  Sources reach their limit in the order of limit / weight, so the
    level per unit of weight is read off where the first source stays below it.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    level = ((F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
            .withColumn("wanted", share * F.sum("source_size").over(everything))
            .withColumn("weights", F.sum("weight").over(everything))
            .withColumn("level", level)
            .withColumn("rank", F.row_number().over(by_limit))
            .withColumn("open", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                             F.struct("rank", "level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("open.level") * F.col("weight")), "limit"))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often every document is in the mix: (doc, size, source_size, target, copies).

    ``doc`` is the whole input row, whatever its columns are named.  Every row is
    returned, also with no copy.  A null text has no words, a null source is a
    source of its own, and rows equal in id and text count one by one.  The same
    rows and seed give the same mix.
    """
    size = F.col("size")
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # the source, never null, as a join key
    octave = F.greatest(F.length(F.bin(size)) - 4, F.lit(0)).cast("int")  # sizes alike in their leading four bits
    rows = (docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
            .withColumn("named", named))
    rows = (rows.withColumn("kind", octave * 16 + F.expr("shiftright(size, greatest(length(bin(size)) - 4, 0))"))
            .withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(SLICES))))
    block = ["named", "kind", "slice"]
    counts = rows.groupBy(*block).agg(F.first("source").alias("source"), F.count(F.lit(1)).alias("documents"),
                                      F.sum("size").alias("words"))
    sources = counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumn("named", named).drop("source")
    earlier = Window.partitionBy("named").orderBy("kind", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.select(*block, F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("before"))
               .join(targets, "named"))
    number = F.row_number().over(Window.partitionBy(*block).orderBy("size", "id"))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "named"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(F.col("position") * expected + offset) - F.floor((F.col("position") - 1) * expected + offset)
    return (rows.withColumn("number", number).join(offsets, block)
            .withColumn("position", F.col("before") + F.col("number"))
            .select("doc", "size", "source_size", "target",
                    F.least(crossed, F.ceil(expected)).cast("long").alias("copies")))


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns unchanged."""
    return (mix_sources(docs, weights, **options).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document,
    its sources weighing 3, 1, 2, repeating, none taken more than twice."""
    mix = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"), weights=[3, 1, 2], share=1.5, most=2.0)
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
