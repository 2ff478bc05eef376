"""Co-occurrence of genres, platforms and publishers, and the sales performance of their combinations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr

from lodework.operators.itemsets import (
    generate_association_rules,
    count_baskets,
    mine_itemsets_from_counts,
)
from lodework.plans.games.listings import ATTRIBUTES

# Minimum support is low to include niche publishers; minimum confidence is high to limit the number of rules.
MIN_SUPPORT = 0.0006
MIN_CONFIDENCE = 0.6
MIN_LIFT = 0.2


def count_attribute_combinations(games: DataFrame, **flags: Column) -> DataFrame:
    """Count games per genre, platform and publisher as ``baskets``, with a conditional count for each named flag."""
    return count_baskets(games, ATTRIBUTES, **flags)


def mine_itemsets(combination_counts: DataFrame) -> DataFrame:
    return mine_itemsets_from_counts(combination_counts, ATTRIBUTES, MIN_SUPPORT)


def build_itemset_report(itemsets: DataFrame) -> DataFrame:
    """Format frequent itemsets as strings, with their size, ``games`` count and ``support``."""
    return itemsets.withColumn("itemset", _format_itemset("items")).selectExpr(
        "itemset", "size(items) AS item_count", "baskets AS games", "support"
    )


def build_rule_report(itemsets: DataFrame) -> DataFrame:
    """Generate association rules from frequent itemsets, formatting the antecedent and consequent as strings."""
    rules = generate_association_rules(
        itemsets, MIN_CONFIDENCE, MIN_LIFT
    ).withColumnRenamed("baskets", "games")
    return rules.withColumns(
        {column: _format_itemset(column) for column in ("antecedent", "consequent")}
    )


def compute_itemset_hit_lift(tiered_games: DataFrame) -> DataFrame:
    """Compute each frequent itemset's ``hits`` (games above the lowest tier) and ``lift`` over the overall hit rate."""
    itemsets = mine_itemsets(
        count_attribute_combinations(tiered_games, hits=col("cluster_no") > 0)
    )
    return itemsets.withColumn("itemset", _format_itemset("items")).selectExpr(
        "itemset",
        "baskets AS games",
        "hits",
        "hits / baskets AS hit_share",
        "try_divide(hits / baskets, try_divide(all_hits, all_baskets)) AS lift",
    )


def compute_concentration(
    games: DataFrame, group_column: str, attribute: str
) -> DataFrame:
    """Measure how concentrated each group (e.g. publisher) is in one value of another attribute (e.g. genre).

    Returns each group's ``games`` and ``distinct_values`` counts, its mode as ``leading_value``, and the mode's share
    of the games. Ties are broken by name. Games with a null in either column are excluded.
    """
    pair_counts = (
        games.select(group_column, attribute)
        .dropna()
        .groupBy(group_column, attribute)
        .count()
    )
    return pair_counts.groupBy(group_column).agg(
        expr("sum(count) AS games"),
        expr("count(*) AS distinct_values"),
        expr(f"min_by({attribute}, struct(-count, {attribute})) AS leading_value"),
        expr("max(count) / sum(count) AS leading_share"),
    )


def _format_itemset(column: str) -> Column:
    return array_join(column, " | ")
