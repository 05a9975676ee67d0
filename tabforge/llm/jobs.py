"""Jobs over the tables of a folder; each takes ``(spark, folder)`` and returns
one row per document, vector or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.bpe import decode, encode, read_vocabulary
from tabforge.llm.exact_duplicates import exact_duplicates
from tabforge.llm.labelled import fold
from tabforge.llm.mixing import mix_sources
from tabforge.llm.near_duplicates import near_duplicates
from tabforge.llm.near_vectors import near_vectors
from tabforge.llm.personal_data import find_personal_data
from tabforge.llm.phrase_index import PhraseIndex, copied_passages
from tabforge.llm.quality import fit_quality, score_quality
from tabforge.llm.toxicity import fit_toxicity, score_toxicity
from tabforge.llm.url_filter import judge_urls

#: Host, beginning of the path, and what to do with pages below it.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes the tokens again: their number, and
    SHA-256 digests of the ids, joined by commas, and of the decoded text."""
    vocabulary = read_vocabulary()
    tokens = decode(encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each vector belongs to, within its label."""
    return near_vectors(_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mix_sources(_table(spark, folder, "documents"))
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "shards")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has personal data or terms that give it away."""
    found = find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str):
        return F.size(F.filter("entities", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("entities"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a third of the labels is held out for tests."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels"), folds=3, held_out=1)
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "plain", "misspelled", "quoted")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is; a quarter of the labels is held out for tests."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels"), folds=4, held_out=2)
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is copied from texts of the benchmark."""
    found = copied_passages(PhraseIndex(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
