"""Product co-purchase graph: products linked when they appear in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.graph import connected_components, star_edges
from gatehouse.sources.tables import Marketplace


def product_copurchase_components(items: DataFrame) -> DataFrame:
    """Each product's co-purchase component (its smallest product id) and its size."""
    nodes = items.select(F.col("product_id").alias("node")).where(F.col("node").isNotNull())
    labels = connected_components(nodes, star_edges(items, "order_id", "product_id"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("product_id"), F.col("component").alias("component_id"),
                    "component_size"))


def run_product_copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_copurchase_components(Marketplace(spark, source_dir).items)
