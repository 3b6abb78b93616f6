"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order.  Each takes the session, the documents
its predecessor kept and the folder of tables, and returns a DataFrame; all
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.llm import exact_dedup, jobs, mixing, pieces, simhash_dedup, toxicity
from chirpflow.llm.tables import written

FILE_BYTES = 64 << 20


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is listed."""
    return docs.join(ids.select(F.col("doc_id").alias("_kept")), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    scored = toxicity.with_score(docs, jobs.toxicity_model(spark, tables_dir), "_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts; of a row repeated under one id, one."""
    kept = _with_ids(docs, exact_dedup.exact_duplicates(docs).where("kept"))
    repeats = Window.partitionBy("doc_id", F.xxhash64(F.translate("text", " \t\n\x0b\x0c\r", ""))).orderBy(F.desc(F.length("text")))
    return kept.withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1").drop("_copy")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return _with_ids(docs, simhash_dedup.near_duplicates(docs, words=4, max_bits=4).where("doc_id <=> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, laid out so that every run of files mixes the sources by tempered weights."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    total = docs.agg(F.sum(size)).first()[0] or 0
    mixed = mixing.mix_sources(docs, size=size)
    return mixing.in_order(mixed, -(-total // mixing.BLOCK_BYTES), FILE_BYTES // mixing.BLOCK_BYTES)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids and the four best segmentations of every document, with its file and row in the mixed order where it was read from files."""
    order: tuple[str, ...] = ()
    if docs.inputFiles():
        docs = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
        order = ("file", "row")
    return pieces.encode_pieces(docs, pieces.read_vocabulary(), n=4, keep=order)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the checkpoint folder and read again."""
    docs = jobs.documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
