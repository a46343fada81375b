"""Jobs over a folder of tables: each applies one operator of this package to a whole
table and returns its result in columns that are easy to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm import (licenses, line_rules, mixing, near_text, near_vectors, packing,
                            substrings, token_alignment, top_vectors, toxicity, vector_codes,
                            wrappers)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _held_out(id_col: str = "doc_id"):
    """The fifth of the documents that no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four fifths of the labels."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = toxicity.train(toxicity.labelled_documents(docs, labels.where(~_held_out())))
    return toxicity.score_documents(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the base license phrases in every document, and all licenses found."""
    found = licenses.detect_licenses(_read(spark, data_dir, "documents"))
    base, rest = F.col("base"), F.col("detections")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    confidence = F.transform(rest, lambda d: F.element_at(F.create_map(*[
        F.lit(x) for pair in licenses.CONFIDENCE.items() for x in pair]), d["rank"]))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).cast("long").alias("first_word"),
        F.array_max(base["first"]).cast("long").alias("last_word"),
        joined(base["label"]).alias("base_labels"),
        joined(F.concat(base["label"], rest["label"])).alias("labels"),
        F.greatest(F.coalesce(F.array_max(confidence), F.lit(0.0)),
                   F.when(F.size(base) > 0, 0.95).otherwise(0.0)).alias("score"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that small sources are repeated and large ones thinned out."""
    docs = _read(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the packed sequences."""
    pieces = packing.token_pieces(_read(spark, data_dir, "documents"), packing.tokenizer_file())
    return packing.place_pieces(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = wrappers.extract_main_text(_read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    found = near_text.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3,
                                      percent=85, bands=24, rows=6)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                        (F.col("doc_id") == F.col("component")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label at a cosine of 0.93 or more."""
    found = near_vectors.near_vectors(_read(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return top_vectors.top_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat passages of earlier ones, and a digest of the
    words that stay."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substrings.remove_repeated(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    aligned = token_alignment.align_documents(
        _read(spark, data_dir, "documents"), packing.tokenizer_file(),
        packing.tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_alignments(
        aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         "groups_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are long and varied enough, and stay so without the lines that their
    source repeats."""
    return line_rules.judge_documents(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in 16 bytes, and what the compression loses."""
    coded, codebooks, n_components = vector_codes.compress_vectors(
        _read(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebooks_digest(codebooks, n_components)).alias("codebooks_sha256"))
