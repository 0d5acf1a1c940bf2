"""The corpus pipeline, stage by stage on a small corpus."""

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from msgflow.session import materialize


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = materialize(stage(spark, docs, sf0001), "pipeline-test")
        assert docs.columns == columns, name
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after and after <= before, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).drop("ids").collect()
    assert {p.doc_id for p in pieces} == after
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_one_row_of_each_group_stays(spark, sf0001):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a"))] * 5 + [(None, text("b"))] * 3 + [(7, text("c")), (8, text("c")), (8, text("d")), (None, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumn("_row", F.lit("own"))
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf0001)
    assert {r._row for r in kept.collect()} == {"own"}
    want = {(1, text("a")), (None, text("b")), (7, text("c")), (8, text("d"))}
    assert kept.count() == 4 and {(r.doc_id, r.text) for r in kept.collect()} == want
    assert {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, kept, sf0001).collect()} == want
