"""Market basket analysis job: mines frequent itemsets and association rules from any array column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    size,
    sort_array,
)

from lodework.operators.itemsets import (
    generate_association_rules,
    mine_itemsets_from_arrays,
)
from lodework.sources.readers import read_table
from lodework.sources.writers import write_tables

MIN_SUPPORT = 0.05
MIN_BASKETS = 10
MIN_CONFIDENCE = 0.6
MIN_LIFT = 0.2


def run_basket_mining(
    spark: SparkSession,
    baskets: str | DataFrame,
    column: str,
    output: str,
    min_support: float = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine frequent itemsets and association rules from a column of variable-length item arrays.

    Writes the ``itemsets`` and ``rules`` tables under ``output``, with items stored as arrays. Returns their union
    with items formatted as strings: one row per itemset, with an empty ``consequent``, and one row per rule, whose
    ``itemset`` combines its antecedent and consequent.
    """
    baskets_df = read_table(spark, baskets) if isinstance(baskets, str) else baskets
    itemsets = mine_itemsets_from_arrays(baskets_df, column, min_support, min_baskets)
    rules = generate_association_rules(itemsets, min_confidence, min_lift)
    written_tables = write_tables(
        spark, output, {"itemsets": lambda: itemsets, "rules": lambda: rules}
    )
    rules_with_items = written_tables["rules"].withColumn(
        "items", sort_array(concat("antecedent", "consequent"))
    )
    return rules_with_items.unionByName(
        written_tables["itemsets"], allowMissingColumns=True
    ).select(
        _format_itemset("items").alias("itemset"),
        coalesce(_format_itemset("consequent"), lit("")).alias("consequent"),
        size("items").alias("item_count"),
        *("baskets", "support", "confidence", "lift"),
    )


def _format_itemset(column: str) -> Column:
    return array_join(col(column).cast("array<string>"), " | ")
