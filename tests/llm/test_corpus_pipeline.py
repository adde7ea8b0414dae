"""All stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, removed string, mixing int, key string, _key string, made int"


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(21)
    syllables = ["the", "and", "ing", "ter", "or", "en", "al", "st", "re", "io"]
    words = ["".join(random.choice(syllables, 2)) for _ in range(400)]
    return [" ".join(random.choice(words, random.integers(60, 120))) for _ in range(40)]


@pytest.mark.parametrize("lang", ["en", None])
def test_all_stages_with_odd_rows_and_clashing_columns(spark, tmp_path, texts, lang):
    shared = " ".join(texts[0].split()[:50])
    made = [*texts, texts[3], f"{texts[4]} more", f"{texts[39][::-1]} {shared}", None, "", "12 !", "x" * 200_000]
    rows = [(i, text, lang, "a" if i % 3 else None, None, "clash", 1, "clash", "clash", 2) for i, text in enumerate(made)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == [column.split()[0] for column in COLUMNS.split(", ")]
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    assert set(range(43)) <= set(kept["language identification"])
    assert {3, 4} <= set(kept["near duplicates"]) and not {40, 41} & set(kept["near duplicates"])
    assert kept["repeated passages"][42] and shared not in kept["repeated passages"][42] and len(kept["repeated passages"]) >= 40
    ids = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0 < len(ids) < 47 and all(row.n_tokens == len(row.input_ids) for row in ids)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_workers_give_freed_memory_back(spark, texts):
    frame = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string").coalesce(1)
    corpus_pipeline.known_language(spark, frame, "").count()

    @F.arrow_udf("long")
    def kept(column: pa.Array) -> pa.Array:
        def resident() -> int:
            with open("/proc/self/statm") as read:
                return int(read.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

        before = resident()
        for _ in range(3):
            block = np.ones(29 << 20, np.uint8)
            del block
        return pa.array([resident() - before] * len(column))

    assert frame.select(F.max(kept("text"))).first()[0] < 16 << 20
