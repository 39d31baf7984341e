"""Feature transformations over the labelled embeddings and the text lines.

Each transform is a pyspark.ml stage; the job reports, per transform, the
output dimension and simple aggregates (mean L2 norm, mean of the first
coordinate) so the transformed vectors can be checked without collecting
them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (DCT, Binarizer, ElementwiseProduct, MaxAbsScaler, MinMaxScaler, Normalizer, PCA,
                                PolynomialExpansion, StandardScaler, StopWordsRemover, VectorIndexer, VectorSlicer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.functions.fields import words_lower_whitespace
from logvane.sources.tables import read_table

SEED = 42


def embedding_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of the most common dimension as ml vectors; ``embedding_transforms`` counts the others."""
    emb = read_table(spark, root, "embeddings", "vec_id", "embedding", "label").where(F.col("embedding").isNotNull())
    dim = emb.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()["d"]
    return emb.where(F.size("embedding") == dim).select(
        "vec_id", "label", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))


def embedding_transform_stages(dim: int) -> dict:
    """The transforms applied to the embedding vectors, keyed by output column."""
    weights = Vectors.dense([1.0 + (i % 3) for i in range(dim)])
    return {
        "l1_normalized": Normalizer(inputCol="features", outputCol="l1_normalized", p=1.0),
        "max_normalized": Normalizer(inputCol="features", outputCol="max_normalized", p=float("inf")),
        "standard_scaled": StandardScaler(inputCol="features", outputCol="standard_scaled", withMean=False,
                                          withStd=True),
        "min_max_scaled": MinMaxScaler(inputCol="features", outputCol="min_max_scaled"),
        "max_abs_scaled": MaxAbsScaler(inputCol="features", outputCol="max_abs_scaled"),
        "binarized": Binarizer(inputCol="features", outputCol="binarized", threshold=0.0),
        "dct": DCT(inputCol="features", outputCol="dct", inverse=False),
        "weighted": ElementwiseProduct(inputCol="features", outputCol="weighted", scalingVec=weights),
        "pca": PCA(inputCol="features", outputCol="pca", k=min(3, dim)),
        "sliced": VectorSlicer(inputCol="features", outputCol="sliced", indices=[0, 1]),
        "indexed": VectorIndexer(inputCol="binarized", outputCol="indexed", maxCategories=10),
        "poly": PolynomialExpansion(inputCol="sliced", outputCol="poly", degree=3),
    }


def embedding_transformed(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings with every transform's output column."""
    vecs = embedding_vectors(spark, root)
    dim = len(vecs.first()["features"])
    stages = list(embedding_transform_stages(dim).values())
    return Pipeline(stages=stages).fit(vecs).transform(vecs)


def embedding_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Per transform: output dimension, rows, mean L2 norm and mean first coordinate (one pass).

    ``left_out`` counts the embeddings that are null or of another length than most.
    """
    out = embedding_transformed(spark, root)
    total = read_table(spark, root, "embeddings").count()
    names = list(embedding_transform_stages(1).keys())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(names):
        arr = vector_to_array(F.col(name))
        aggs += [F.max(F.size(arr)).alias(f"d{i}"),
                 F.avg(F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))).alias(f"n{i}"),
                 F.avg(F.get(arr, 0)).alias(f"f{i}")]
    wide = out.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("transform"), F.col(f"d{i}").alias("dim"), F.col("rows").alias("rows"),
                 (F.lit(total) - F.col("rows")).alias("left_out"),
                 F.col(f"n{i}").alias("mean_norm"), F.col(f"f{i}").alias("mean_first"))
        for i, name in enumerate(names)]))
    return wide.select(stacked.alias("t")).select("t.*")


def content_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts of lower-cased words in the text lines with English stop words removed."""
    lines = read_table(spark, root, "text_files", "line").select(words_lower_whitespace(F.col("line")).alias("w"))
    kept = StopWordsRemover(inputCol="w", outputCol="kept").transform(lines)
    return kept.select(F.explode("kept").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
