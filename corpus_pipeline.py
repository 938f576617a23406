"""Training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps;
``run`` writes every stage's result as Parquet under the checkpoint folder and
reads it back, so a stage that is lost starts from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_telemetry.llm import contamination, language_id, near_duplicates, sharding, source_mixing
from spark_telemetry.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts whose language can't be told: null texts and those without a letter.

    Where no row has a language to learn from, no language can be told, but all texts with a
    letter stay.  Repeated rows are judged alike; an empty table stays empty."""
    network = language_id.train_network(docs.where(~language_id.held_out(F.col("doc_id"))))
    if not network:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(docs, network)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, also of repeated rows; texts without a
    word, null ones too, are one group."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null texts hold none."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take every source's documents as often as its weight asks for, twice at most.

    A null source is a source like others; texts without a word, null ones too, take no room."""
    return source_mixing.mixed_documents(docs, weights=[3, 1, 2], share=1.5, most=2.0)


def place_in_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place the mix in forty shards of near-equal bytes: every row with its size, shard and slot.

    Null texts have the size of their record alone, repeated rows a place each, an empty table
    none.  Where a column of the documents has one of these names, the new one ends in "_new"."""
    placed = sharding.shard_documents(docs, shards=40)
    taken = {name.lower() for name in docs.columns}
    return placed.select("doc.*", *[F.col(name).alias(name + "_new" * (name in taken)) for name in ("size", "shard", "slot")])


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
