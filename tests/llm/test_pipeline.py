"""The corpus pipeline from documents to packed sequences, over texts made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in ("ba", "lo", "mi", "tu", "re") for b in ("n", "st", "rk", "l") for c in ("a", "er", "ing", "o", "um")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."
    shared = prose(80)
    rows = [(k, "\n".join(prose(12) for _ in range(9)), "en", "ab"[k % 2], None) for k in range(60)]
    rows += [(100 + k, rows[0][1] + " again", "en", "a", 3) for k in range(5)]
    rows += [(200 + k, f"{prose(90)}\n{shared}\n{prose(90)}", None, None, 0) for k in range(3)]
    rows += [(300, "spam " * 400, "en", "a", 1), (301, "", "en", "b", 0), (302, None, None, None, None), (303, "too short", "en", "a", 9)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_decides_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, stages = docs.columns, dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}

    good = stages["quality rules"](spark, docs, folder).cache()
    assert not ids(good) & {300, 301, 302, 303} and set(range(60)) <= ids(good)
    first = stages["near duplicates"](spark, good, folder).cache()
    assert ids(good) - ids(first) == set(range(100, 105))
    cut = stages["repeated text"](spark, first, folder).cache()
    before, after = ({r.doc_id: r.text for r in df.collect()} for df in (first, cut))
    assert {k for k in before if before[k] != after[k]} == {200, 201, 202}
    assert cut.where(F.col("n_chars") != F.length("text")).count() == 0
    mixed = stages["source mix"](spark, cut, folder)
    assert ids(mixed) <= ids(cut)
    assert all(df.columns == columns for df in (good, first, cut, mixed))


def test_pipeline_packs_sequences_without_gaps(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert pieces and not {p.doc_id for p in pieces} & {100, 101, 102, 103, 104, 300, 301, 302, 303}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
