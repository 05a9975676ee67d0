"""From raw documents to tokens for training.

Drops bad texts, exact copies and near copies, mixes the sources to their target
weights and encodes what is left.  Each stage is written before the next one
reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.bpe import decode, encode, read_vocabulary
from tabforge.llm.exact_duplicates import exact_duplicates, placed
from tabforge.llm.mixing import laid_out, mix_sources
from tabforge.llm.near_duplicates import near_duplicates
from tabforge.llm.quality import fit_quality, good_documents
from tabforge.session import fresh_name, work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the classifier predicts to be good."""
    return good_documents(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each text; null and empty texts are equal."""
    place = "place"
    while place in map(str.lower, docs.columns):
        place += "_"
    rows = placed(docs, place)
    dropped = exact_duplicates(rows).where("not kept").select(F.col("place").alias(place))
    return rows.join(dropped, place, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, linked from a similarity
    of 0.8 on, and all without an id.

    Rows that share an id stay if any of them does.
    """
    dropped = near_duplicates(docs, percent=80).where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share, in training order."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    return laid_out(mix_sources(rows, keep=("document",))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the SHA-256 digest of the text that they decode to."""
    vocabulary = read_vocabulary()
    tokens = decode(encode(docs, vocabulary), vocabulary)
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every result but the last is written to
    the shared folder and read again."""
    folder = work_dir(spark, "corpus", fresh_name())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            schema = docs.schema
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.schema(schema).parquet(f"{folder}/{number}")
    return docs
