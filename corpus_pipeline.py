"""Preparation of a training corpus from a table of documents.

Each stage takes all documents that the stage before it kept and writes its own result, so
a run can be followed, and repeated from any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm import mixing, near_text, packing, substrings, toxicity
from basketmine.session import scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    known = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return toxicity.drop_toxic(docs, toxicity.train(toxicity.labelled_documents(docs, known)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_text.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has. Documents that
    consist of such passages go."""
    cut = substrings.remove_repeated(docs)
    return (cut.where("n_removed < n_words or n_words = 0")
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text"))
                        .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their target weights."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the packed corpus: which tokens of which document lie where."""
    pieces = packing.token_pieces(docs, packing.tokenizer_file())
    return packing.place_pieces(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed corpus's index."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
