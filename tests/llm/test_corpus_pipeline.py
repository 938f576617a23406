"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Size string, slot int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(1, "seven quiet otters carried the blue lantern over eleven wooden bridges"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rng = random.Random(3)
    syllables = {"aa": "ka to mi ru se no".split(), "bb": "urg eld ith orm ack und".split()}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(30, 90)))

    rows = [(i, text(("aa", "bb")[i % 2]), ("aa", "bb")[i % 2], f"s{i % 3}", 1, "big", i) for i in range(80)]
    rows += [(100 + i, rows[5][1], "bb", "s0", 1, None, None) for i in range(4)] + [rows[8]]
    rows += [(200, rows[1][1] + " " + items[0][1] + " " + rows[3][1], "bb", None, 1, "", 1)]
    rows += [(300, None, None, None, None, None, None), (301, "", "aa", "s1", 0, "", 1), (302, "12 -", None, "s1", 4, "", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_every_stage_takes_effect(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables)
        columns = result.columns
        assert columns[:len(docs.columns)] == docs.columns
        docs = spark.createDataFrame(result.collect(), result.schema)
        kept[name] = sorted(r.doc_id for r in docs.collect())
    languages, distinct, clean, mix, shards = kept.values()
    assert languages == sorted([*range(80), 8, 100, 101, 102, 103, 200])
    assert distinct == [*range(80), 200] and clean == [*range(80)]
    assert set(mix) <= set(clean) and max(map(mix.count, mix)) <= 2 and shards == mix
    assert columns[-3:] == ["size_new", "shard", "slot_new"]


def test_empty_table_stays_empty(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
