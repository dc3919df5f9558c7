"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.decontamination import find_benchmark_passages
from ticketlens.llm.importance import resample_by_importance
from ticketlens.llm.language_model import score_texts, train_language_model
from ticketlens.llm.licences import scan_licences
from ticketlens.llm.near_duplicates import near_duplicates
from ticketlens.llm.page_text import extract_page_text
from ticketlens.llm.pieces import decode_pieces, encode_pieces
from ticketlens.llm.surrogates import replace_personal_data
from ticketlens.llm.top_products import search_top_products
from ticketlens.llm.toxicity import learn_toxicity, score_toxicity
from ticketlens.llm.url_filters import judge_urls

#: Derives the surrogates of these example jobs; real corpora need a secret key of their own.
SURROGATE_KEY = "example key"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 3-word shingle sets are at least 85 % alike; keep the smallest id of each group."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, similarity=0.85)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into piece ids and decode them, with digests of both."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(documents))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


#: Host, path and verdict of the rules that pages are judged by.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url, with the rule that decided."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List for every document the benchmark items of which it holds a passage."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")


def _toxicity_labels(spark: SparkSession, data_dir: str, documents: DataFrame) -> DataFrame:
    return documents.join(_table(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from two thirds of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_toxicity(_toxicity_labels(spark, data_dir, documents).where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "toxic_spans",
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by keyed surrogates."""
    return replace_personal_data(_table(spark, data_dir, "documents"), SURROGATE_KEY)


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word pair model of nine tenths of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train_language_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        F.col("lm_score").alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one."""
    embeddings = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return search_top_products(embeddings, F.col("vec_id") % 20 == 0)


#: Good documents that the target is counted from at most, picked by a hash of their ids.
TARGET_SAMPLE = 20_000


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep as large a share of all documents as is good among the labelled, those most like the good ones."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    picked = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_SAMPLE)
    good = documents.join(F.broadcast(picked), "doc_id", "left_semi")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample_by_importance(documents, good, share)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts and other parts around it."""
    texts = extract_page_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


#: Share of a notice's words that must be found to name its licence.
NOTICE_SHARE = 0.8


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names in a phrase or by most of a notice, and where phrases stand.

    ``score`` is 1 where a phrase stands, else the greatest share of a notice that was found.
    """
    found = scan_licences(_table(spark, data_dir, "documents").select("doc_id", "text"))
    notices = F.filter("notices", lambda n: n["share"] >= NOTICE_SHARE)
    by_phrase = F.array_sort(F.array_distinct("phrases.label"))
    by_any = F.array_sort(F.array_union("phrases.label", notices["label"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(by_phrase, ",").alias("base_labels"),
        F.array_join(by_any, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
