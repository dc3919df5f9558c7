"""Prepare the documents of a data folder for training a language model.

Toxic documents, near-duplicates and documents with benchmark passages are removed, personal
data is replaced, and the rest is encoded into piece ids. Each stage is written as Parquet
under the session's checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.decontamination import find_benchmark_passages
from ticketlens.llm.near_duplicates import near_duplicates
from ticketlens.llm.pieces import decode_pieces, encode_pieces
from ticketlens.llm.queries import SURROGATE_KEY
from ticketlens.llm.surrogates import replace_personal_data
from ticketlens.llm.toxicity import learn_toxicity, score_toxicity
from ticketlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below 0.7, learning from all labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = score_toxicity(docs, model, keep_text=True)
    return scored.where("toxicity < 0.7").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates keep one row, that with the smallest id; five words, similarity 0.8.

    Ids may be missing or stand for several texts, so rows are told apart by id and text. Rows
    without an id are kept only if no copy has one. Rows without words are no copies and stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    found = near_duplicates(docs.select(key.alias("__key"), "text"), "__key").where("n_shingles > 0")
    copies = found.groupBy("__key").agg(F.first("kept").alias("__kept"), F.count(F.lit(1)).alias("__rows"))
    copies = materialize(copies.where("__rows > 1 or not __kept"), "copies")
    marked = docs.withColumn("__key", key).join(copies, "__key", "left")
    repeated = marked.where("__kept").dropDuplicates(["__key"])
    return marked.where("__kept is null").union(repeated).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("benchmark_items") == 0).select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates, with the number of characters brought up to date."""
    replaced = replace_personal_data(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with the text that they decode to."""
    return decode_pieces(encode_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
