"""The operators of this package applied to the tables of a data folder.

Every job takes the session and the folder, reads whole tables and returns
one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import (backoff_model, exact_dedup, filter_audit, html_text, importance, mixing, nearest, personal_data, pieces, repeats, sharding,
                           simhash_dedup, toxicity)
from chirpflow.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in an order that mixes the sources by tempered weights: doc_id, source, slot, place."""
    docs = documents(spark, tables_dir).select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    mixed = mixing.mix_sources(docs, size=F.col("size"))
    return mixed.select("doc.doc_id", "doc.source", "slot", "place")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page, laid out: page_id, text."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"), id_col="page_id").withColumnRenamed("doc_id", "page_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector among all other vectors."""
    return nearest.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids and the four best segmentations of every document, and whether decoding restores its text."""
    vocabulary = pieces.read_vocabulary(model_file)
    docs = documents(spark, tables_dir).select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc"))
    encoded = pieces.encode_pieces(docs, vocabulary, n=4, keep=("crc",))
    decoded = pieces.decode_pieces(encoded.withColumn("decoded", F.col("ids")), vocabulary, "decoded")
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "score", "others", (F.crc32(F.col("text").cast("binary")) == F.col("crc")).alias("restored"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated passages: sizes, the digest of the kept bytes, and the text they hold.

    Passages are cut by bytes; what remains of a character cut in two is U+FFFD in ``text``.
    """
    left = repeats.remove_repeats(documents(spark, tables_dir))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


# One document in HELD_OUT is never learned from.
HELD_OUT = 5


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """The toxicity classifier, fitted on the labelled documents that are not held out."""
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT != 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(learned)
    return toxicity.fit(documents(spark, tables_dir), labels)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, whether it was held out from learning, score, predicted."""
    scored = toxicity.with_score(documents(spark, tables_dir).select("doc_id", "text"), toxicity_model(spark, tables_dir))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, tables_dir))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k.name))).cast("long").alias(f"n_{k.name}") for k in personal_data.BASE_KINDS]
    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_list(every).alias("spans"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and position of every document, with near-equal bytes per shard."""
    return sharding.shard_documents(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(documents(spark, tables_dir), words=4, max_bits=4)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group, kept document and digest of every document."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents with 20 words or more, drawn for their likeness to the benchmark's texts."""
    weights = importance.importance_weights(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return importance.resample(weights, percent=25).select("doc_id", "n_features", "weight", "score", "rank")


# One document in LM_HELD_OUT is scored by the language model without being learned from.
LM_HELD_OUT = 7


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by word pairs and by single words."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LM_HELD_OUT == 2
    return backoff_model.score_texts(documents(spark, tables_dir), held_out)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
