"""Predict an item's category from its description using multinomial naive Bayes.

The model is a table of word counts and prediction is a join against it, so neither the vocabulary nor the categories
need to fit on one machine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.operators.window import date_literal
from caskbook.sources.scratch import materialize

_SMOOTHING = 0.1


def describe_items(facts: DataFrame, train_before: date) -> DataFrame:
    """Return the most frequent description and category, and the dataset split, of each item with a description.

    ``item_role`` is ``unlabeled`` without a category, ``train`` if sold before ``train_before``, otherwise ``test``.
    """
    item_counts = facts.filter("item_number IS NOT NULL").groupBy(
        "item_number", "item_description", "category"
    )
    item_counts = item_counts.agg(
        F.count("*").alias("lines"), F.min("sale_date").alias("first_sold")
    )
    value_counts = (
        item_counts.unpivot(
            ["item_number", "lines", "first_sold"],
            ["item_description", "category"],
            "field",
            "value",
        )
        .groupBy("item_number", "field", "value")
        .agg((-F.sum("lines")).alias("rarity"), F.min("first_sold").alias("first_sold"))
    )

    def most_frequent(field: str) -> Column:
        is_candidate = (F.col("field") == field) & F.col("value").isNotNull()
        return F.min(F.when(is_candidate, F.struct("rarity", "value")))["value"]

    is_before_cutoff = F.min("first_sold") < date_literal(train_before)
    split = (
        F.when(most_frequent("category").isNull(), "unlabeled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    items = value_counts.groupBy("item_number").agg(
        most_frequent("item_description").alias("item_description"),
        most_frequent("category").alias("known_category"),
        split.alias("item_role"),
    )
    return items.filter("item_description IS NOT NULL")


def predict_categories(facts: DataFrame, train_before: date) -> DataFrame:
    """Add ``predicted_category`` to :func:`describe_items`, falling back to the majority class if no word is known."""
    items = materialize(describe_items(facts, train_before)).rows
    train = items.filter("item_role = 'train'").withColumnRenamed(
        "known_category", "category"
    )
    word_counts = (
        train.select("category", F.explode(_description_tokens()).alias("word"))
        .groupBy("word", "category")
        .count()
    )
    categories = train.groupBy("category").agg(
        F.count("*").alias("items"), F.sum(F.size(_description_tokens())).alias("words")
    )
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    majority_class = (
        categories.orderBy(F.desc("items"), "category")
        .limit(1)
        .select("category")
        .scalar()
    )

    # Scores are relative to an unseen word, so only a category's own words count. Decimal sums are order-independent.
    log_likelihood_ratio = F.sum(
        F.log1p(F.col("count") / _SMOOTHING).cast("decimal(18,9)")
    )
    matches = (
        items.select(
            "item_number",
            F.size(_description_tokens()).alias("length"),
            F.explode(_description_tokens()).alias("word"),
        )
        .join(word_counts, "word")
        .groupBy("item_number", "length", "category")
        .agg(log_likelihood_ratio.alias("evidence"))
        .join(categories, "category")
    )
    cost = (
        F.col("length") * F.log(F.col("words") + _SMOOTHING * vocab_size)
        - F.log("items")
        - F.col("evidence")
    )
    min_cost_category = F.min(F.struct("cost", "category")).alias("best")
    best_matches = (
        matches.withColumn("cost", cost).groupBy("item_number").agg(min_cost_category)
    )
    predicted = F.coalesce("best.category", majority_class).alias("predicted_category")
    return items.join(best_matches, "item_number", "left").select(
        *items.columns, predicted
    )


def _description_tokens() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.upper("item_description")), F.lit(r"[\p{L}\p{N}]+"), 0
        )
    )
