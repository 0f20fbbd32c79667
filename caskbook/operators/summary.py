"""Aggregates that can be refreshed incrementally from a merge's changes, without rescanning the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import MONEY_TYPE, WHOLE_NUMBER_TYPE, total
from caskbook.schema import FACT_COLUMNS

_SUM_TYPES = {
    column.name: WHOLE_NUMBER_TYPE if column.is_integer else MONEY_TYPE
    for column in FACT_COLUMNS
    if column.is_number
}


@dataclass(frozen=True)
class Summary:
    """Sums of fact columns grouped by ``group``; ``sums`` maps each total's name to its source column.

    The stored summary also holds a row count and a non-null count per total, to detect when a group has no rows left
    or a total should become null. ``refreshed`` flags the groups affected by the latest change.
    """

    group: str
    sums: Mapping[str, str]

    @property
    def inputs(self) -> tuple[str, ...]:
        """The fact columns that the summary reads."""
        return (self.group, *self.sums.values())

    def build(self, facts_df: DataFrame) -> DataFrame:
        """Aggregate ``facts_df`` into the stored form of the summary."""
        return facts_df.groupBy(self.group).agg(
            *(
                total(column, _SUM_TYPES[column]).alias(name)
                for name, column in self.sums.items()
            ),
            F.count("*").alias("transaction_count"),
            *(
                F.count(column).alias(_value_count_name(name))
                for name, column in self.sums.items()
            ),
            F.lit(False).alias("refreshed"),
        )

    def refresh(
        self, stored_df: DataFrame, removed: DataFrame, added: DataFrame
    ) -> DataFrame:
        """Return the stored summary with the ``removed`` fact rows subtracted and the ``added`` rows included."""
        count_cols = ["transaction_count", *map(_value_count_name, self.sums)]

        def apply_sign(summary_df: DataFrame, sign: str, refreshed: bool) -> DataFrame:
            signed_exprs = [
                f"{sign}{name} AS {name}" for name in [*self.sums, *count_cols]
            ]
            return summary_df.selectExpr(
                self.group, *signed_exprs, f"{refreshed} AS refreshed"
            )

        delta_df = apply_sign(self.build(added), "+", True).unionByName(
            apply_sign(self.build(removed), "-", True)
        )
        grouped = (
            apply_sign(stored_df, "+", False).unionByName(delta_df).groupBy(self.group)
        )
        return grouped.agg(
            *(
                F.when(
                    F.sum(_value_count_name(name)) > 0, total(name, _SUM_TYPES[column])
                ).alias(name)
                for name, column in self.sums.items()
            ),
            *(F.sum(name).alias(name) for name in count_cols),
            F.bool_or("refreshed").alias("refreshed"),
        ).filter("transaction_count > 0")

    def present(self, stored_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the group column, its totals and any ``extra_cols`` from the stored summary."""
        return stored_df.select(self.group, *self.sums, *extra_cols)


def _value_count_name(name: str) -> str:
    return f"{name}_values"


DAILY_SALES = Summary(
    "sale_date",
    {
        "total_sale_dollars": "sale_dollars",
        "total_bottles_sold": "bottles_sold",
        "total_volume_liters": "volume_sold_liters",
    },
)
CATEGORY_SALES = Summary(
    "category_name",
    {"total_sale_dollars": "sale_dollars", "total_bottles_sold": "bottles_sold"},
)
