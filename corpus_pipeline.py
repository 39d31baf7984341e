"""The corpus pipeline: from landed documents to packed training sequences.

Toxic documents go, exact and near copies are reduced to one document each,
the sources are mixed to their target weights, and what is left is packed into
sequences.  Each stage takes ``(spark, docs, data_dir)``; its result is written
to the shared work folder and read back before the next stage, so that a lost
executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from logvane.llm.tables import stored
from logvane.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxic score; the model learns from the labelled ones outside the held-out ids."""
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(toxicity.remainder(F.col("doc_id"), 3) != 1))
    return model.add_scores(docs, score="_toxic").where(F.col("_toxic") < jobs.TOXIC_SCORE).drop("_toxic")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_document_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, up to three differing bits."""
    return simhash.drop_near_copies(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, up to twice."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
