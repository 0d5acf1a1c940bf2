"""From raw documents to packed training sequences.

Low-quality documents go first, then all but one of each group of near copies, then passages
that stand in several documents.  What is left is mixed to the target weights of its sources
and packed into sequences.  Each stage is written before the next one reads it, so a lost
executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm import mixing, packing, quality, shingle_join, substring_dedup
from msgflow.llm.tokens import tokenizer_file
from msgflow.session import materialize

#: The id that ends each document in the packed sequences.
END_ID = 1


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the line labelling is fitted on the labelled documents."""
    field = quality.train_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # Columns named like those that the rules add stay what they are.
    names = {c: c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)}
    kept = quality.judge(docs.withColumnsRenamed(names), field).where("kept")
    return kept.select(*[F.col(new).alias(c) for c, new in names.items()])


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key made of id and text, as ids may be missing or stand for several texts, and the key's name."""
    key = "_row"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares most of its shingles, the one with the smallest id."""
    rows, key = _keyed(docs)
    groups = shingle_join.similar_documents(rows, key).select(F.col("doc_id").alias(key), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first.alias("first"))
    # Rows with the same id and text share their key, so one of them is picked here.
    return rows.join(kept.select(f"first.{key}"), key, "left_semi").dropDuplicates([key]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in another place too; ``n_chars`` is counted anew."""
    cut = substring_dedup.remove_duplicates(*_keyed(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of domains, languages and sources takes them."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences, with their token ids."""
    return packing.pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
