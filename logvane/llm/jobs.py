"""The operators applied to the landed tables with production settings.

Each job takes ``(spark, data_dir)`` and returns one row per input row unless
its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.llm import (centroids, exact_dedup, licenses, maxent_lm, mixing, packing, simhash, site_lines, token_files,
                         toxicity, vector_dedup, warc, whitening)
from logvane.sources.tables import read_table

TOXIC_SCORE = 0.7


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, its group's size and its text digest."""
    marked = exact_dedup.mark_document_copies(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every page without the lines that its host repeats on over a tenth of its pages."""
    return site_lines.clean_pages(read_table(spark, data_dir, "pages", "page_id", "url", "html"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of half as many words again takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents", "doc_id", "text", "source"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calibrated toxicity score for every document, learned outside the held-out third of the ids."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    held_out = toxicity.remainder(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return (model.add_scores(docs).select("doc_id", held_out.alias("held_out"), "score",
                                          (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles and its group within three bits."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    marked = simhash.link_near_copies(docs.select(F.monotonically_increasing_id().alias("row"),
                                                  F.col("doc_id").alias("id"), "text"))
    return marked.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, packing.tokenizer_path()).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and report each page's record."""
    files, folder = warc.archive_pages(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
    records = warc.read_archives(files, folder, payload=False)
    return records.where("last").select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices that every document's text carries."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    keyed = docs.select("doc_id", "text")
    return licenses.add_licenses(keyed).select("doc_id", "licenses")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.95 or more and the group that they form."""
    linked = vector_dedup.link_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that never saw the held-out fifth of the ids."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = lambda c: F.coalesce(toxicity.remainder(F.col(c), 5) == 1, F.lit(False)).alias("held_out")
    fold = F.floor(F.crc32(F.col("doc_id").cast("string").cast("binary")) / 5).alias("fold")
    scores = maxent_lm.score_texts(docs.select(F.col("doc_id").alias("id"), fold, held_out("doc_id"), "text"))
    return scores.select(F.col("id").alias("doc_id"), held_out("id"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, read these back and report each document's place."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    files, folder = token_files.write_token_files(docs, packing.tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(files, folder).withColumnRenamed("id", "doc_id")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among eight, with its distance from the centroid."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return centroids.cluster_vectors(vectors).withColumnRenamed("id", "vec_id")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 widest whitened components of every vector, one row each."""
    vectors = whitening.whiten_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return vectors.select("id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened")).select(
        F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), "n", "deviation",
        F.col("col").alias("whitened"), F.get("explained", F.col("pos")).alias("explained"), "identity_error")
