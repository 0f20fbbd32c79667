"""Segment stores by the mix of categories they buy, using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caskbook.functions.common import is_non_empty, total
from caskbook.operators.joins import lookup_join, with_join_hint
from caskbook.operators.ordered import OrderedGroups
from caskbook.session import run_concurrently
from caskbook.sources.scratch import materialize

_STORES_PER_TASK = 50_000


def category_profiles(lines: DataFrame, amount_column: str) -> DataFrame:
    """Return each store's ``total`` of a positive amount and its sparse profile over ``dimensions`` categories.

    ``categories`` holds the sorted indices of the categories the store buys, and ``shares`` their fractions of the total.
    """
    category_totals = materialize(
        lines.groupBy("store_number", "category").agg(
            F.sum(amount_column).alias("amount")
        )
    ).rows
    categories = category_totals.select("category").distinct()
    categories = materialize(
        OrderedGroups(categories, [], ["category"]).number(categories, "number")
    )
    indexed = lookup_join(
        category_totals,
        categories.rows,
        "category",
        size=categories.size,
        spread="store_number",
    )

    entry = F.struct((F.col("number") - 1).cast("int").alias("number"), "amount")
    stores = indexed.groupBy("store_number").agg(
        total("amount").alias("total"), F.sort_array(F.collect_list(entry)).alias("mix")
    )
    # Scale by 100 to get integers, which are exact as doubles, so equal proportions give identical shares.
    scaled_total = (F.col("total") * 100).cast("double")
    return stores.select(
        "store_number",
        "total",
        F.lit(categories.size).alias("dimensions"),
        F.col("mix.number").alias("categories"),
        F.transform(
            "mix.amount", lambda amount: (amount * 100).cast("double") / scaled_total
        ).alias("shares"),
    )


def cluster_profiles(
    profiles: DataFrame, num_segments: int, starts: int = 1, max_passes: int = 100
) -> DataFrame:
    """Add each store's ``segment`` using the lowest-cost of ``starts`` k-means runs. The result is deterministic."""
    materialized = materialize(profiles)
    if not materialized.size:
        return materialized.rows.withColumn("segment", F.lit(0))

    # K-means initialization samples by row position, so partitioning and sort order must depend only on the stores.
    stores = materialized.rows.withColumn("features", _sparse_vector())
    num_partitions = materialized.size // _STORES_PER_TASK + 1
    training = (
        stores.repartition(num_partitions, "store_number")
        .sortWithinPartitions("store_number")
        .persist()
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than segments.
        return KMeans(
            k=num_segments, seed=seed, maxIter=max_passes, tol=1e-5, solver="row"
        ).fit(training)

    try:
        models = run_concurrently(profiles.sparkSession, fit, range(starts))
    finally:
        training.unpersist()
    # Round the costs so floating-point noise from task completion order cannot break a tie.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.setPredictionCol("segment").transform(stores).drop("features")


def segment_stores(
    facts: DataFrame, num_segments: int = 5, starts: int = 4
) -> DataFrame:
    """Return each store's total sales, its segment, and the distance from its profile to the segment centroid."""
    lines = facts.filter(is_non_empty("store_number")).filter(
        "category IS NOT NULL AND sale_dollars > 0"
    )
    assignments = materialize(
        cluster_profiles(category_profiles(lines, "sale_dollars"), num_segments, starts)
    ).rows
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("members"))
    shares = assignments.select(
        "store_number",
        "total",
        "segment",
        F.inline(F.arrays_zip("categories", "shares")),
    )
    shares = shares.withColumn("cell", F.struct("segment", "categories"))
    share_sums = (
        shares.groupBy("segment", "cell")
        .agg(F.sum("shares").alias("sum"))
        .join(with_join_hint(segment_sizes, num_segments), "segment")
    )
    centroids = materialize(
        share_sums.select("cell", (F.col("sum") / F.col("members")).alias("mean"))
    )

    # Each category a store does not buy contributes the squared centroid value to its squared distance.
    sum_of_squares = F.sum(F.col("mean") ** 2)
    category_count = F.count("*")
    centroid_stats = centroids.rows.groupBy("cell.segment").agg(
        sum_of_squares.alias("all_squares"), category_count.alias("all_categories")
    )
    stores = lookup_join(
        shares, centroids.rows, "cell", size=centroids.size, spread="store_number"
    )
    stores = stores.groupBy(
        "store_number", F.col("total").alias("total_sale_dollars"), "segment"
    ).agg(
        F.sum((F.col("shares") - F.col("mean")) ** 2).alias("own"),
        sum_of_squares.alias("squares"),
        category_count.alias("categories"),
    )
    distance_sql = "sqrt(own + IF(categories < all_categories, greatest(all_squares - squares, 0), 0)) AS distance"
    joined = stores.join(with_join_hint(centroid_stats, num_segments), "segment")
    return joined.selectExpr(
        "store_number", "total_sale_dollars", "segment", distance_sql
    )


def _sparse_vector() -> Column:
    """Convert a profile to a sparse vector via JSON, since no built-in function constructs one from columns."""
    vector_fields = {
        "type": F.lit(0),
        "size": F.col("dimensions"),
        "indices": F.col("categories"),
        "values": F.col("shares"),
    }
    vector_struct = F.struct(
        *(column.alias(name) for name, column in vector_fields.items())
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]
