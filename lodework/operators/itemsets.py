"""Frequent itemset and association rule mining over a few categorical columns or an array column.

For categorical columns, each row is a basket with one ``column=value`` item per non-null column. The itemsets are then
exactly the cells of a cube over those columns, so a single aggregation counts them all without candidate generation.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from lodework.functions.literals import quote_identifier
from lodework.functions.numbers import ratio_at_least
from lodework.operators.corpus import replace_tokens
from lodework.operators.encoding import prefixed_values
from lodework.operators.lookups import lookup_join
from lodework.workspace import checkpoint


def mine_frequent_itemsets(
    df: DataFrame, columns: Sequence[str], min_support: float, **flags: Column
) -> DataFrame:
    """Return the non-empty itemsets, as ``items``, whose support is at least ``min_support``.

    ``baskets`` is the number of rows containing the itemset and ``all_baskets`` is the total row count. Each named flag
    adds the same two counts for the rows where it is true, as ``<name>`` and ``all_<name>``.
    """
    return mine_itemsets_from_counts(
        count_baskets(df, columns, **flags), columns, min_support
    )


def count_baskets(df: DataFrame, columns: Sequence[str], **flags: Column) -> DataFrame:
    """Group by ``columns`` and count all rows, as ``baskets``, and the rows where each named flag is true."""
    conditions = {"baskets": lit(True), **flags}
    return df.groupBy(*columns).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def mine_itemsets_from_counts(
    basket_counts: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Mine frequent itemsets from ``count_baskets`` output. Pre-aggregating keeps the cube from expanding every input row."""
    count_cols = basket_counts.columns[len(columns) :]
    cube = basket_counts.cube(*columns).agg(
        (len(columns) - bit_count(grouping_id())).alias("_columns_used"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    itemsets = cube.withColumn("items", prefixed_values(columns, "=")).filter(
        "size(items) = _columns_used"
    )
    itemsets = checkpoint(itemsets.select("items", *count_cols))
    totals = itemsets.filter("size(items) = 0").first()
    itemsets = itemsets.withColumns(
        {
            f"all_{name}": lit(totals[name] if totals else 0).cast("bigint")
            for name in count_cols
        }
    )
    frequent = itemsets.filter(
        (size("items") > 0)
        & ratio_at_least(itemsets.baskets, itemsets.all_baskets, min_support)
    )
    return frequent.withColumn("support", try_divide("baskets", "all_baskets"))


def mine_itemsets_from_arrays(
    df: DataFrame, column: str, min_support: float, min_baskets: int = 1
) -> DataFrame:
    """Mine frequent itemsets from arrays of any length; an itemset must also occur in at least ``min_baskets`` rows.

    Null and duplicate items are ignored, and a null array is an empty basket. Itemsets grow by one item per scan, as in
    Apriori (Agrawal and Srikant, 1994): each basket extends only its frequent itemsets, and only counts are shuffled.
    """
    baskets = checkpoint(
        df.select(
            array_distinct(array_compact(quote_identifier(column))).alias("tokens")
        )
    )
    num_baskets = baskets.count()
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets)
    )
    item_counts = (
        baskets.selectExpr("explode(tokens) AS token")
        .groupBy("token")
        .agg(count("*").alias("baskets"))
    )
    frequent_items = checkpoint(item_counts.filter(is_frequent))

    baskets_with_id = baskets.withColumn(
        "doc_id", monotonically_increasing_id()
    ).filter("size(tokens) > 1")
    pruned_baskets = replace_tokens(
        baskets_with_id, frequent_items.selectExpr("token", "token AS replacement")
    )
    candidates = checkpoint(
        pruned_baskets.groupBy(sort_array("tokens").alias("rest")).count()
    )
    candidates = _extend_itemsets(candidates.withColumn("items", F.slice("rest", 1, 0)))
    levels = [frequent_items.selectExpr("array(token) AS items", "baskets")]
    while True:
        candidates = _extend_itemsets(candidates)
        level = checkpoint(
            candidates.groupBy("items")
            .agg(F.sum("count").alias("baskets"))
            .filter(is_frequent)
        )
        if level.isEmpty():
            break
        levels.append(level)
        candidates = lookup_join(candidates, level.select("items"), "items")
    itemsets = reduce(DataFrame.union, levels).withColumn(
        "all_baskets", lit(num_baskets).cast("bigint")
    )
    return itemsets.withColumn("support", try_divide("baskets", "all_baskets"))


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``items`` and keeping the items after it as the new ``rest``."""
    return candidates.select("*", posexplode("rest")).selectExpr(
        "array_append(items, col) AS items",
        "slice(rest, pos + 2, size(rest)) AS rest",
        "count",
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float, min_lift: float
) -> DataFrame:
    """Return every split of a frequent itemset into ``antecedent`` and ``consequent`` that meets both thresholds.

    Either side may contain multiple items. Also returns ``baskets``, ``support``, ``confidence`` and ``lift``.
    """
    rules = (
        itemsets.filter("size(items) > 1")
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(items)) - 2)) AS mask")
        .selectExpr(
            "filter(items, (item, place) -> getbit(mask, place) = 1) AS antecedent",
            "filter(items, (item, place) -> getbit(mask, place) = 0) AS consequent",
            "baskets",
            "all_baskets",
            "support",
        )
    )
    for side in ("antecedent", "consequent"):
        rules = rules.join(
            itemsets.select("items", "baskets").toDF(side, f"{side}_baskets"), side
        )

    def decimal_product(a: str, b: str) -> Column:
        return col(a).cast("decimal(18, 0)") * col(b).cast("decimal(18, 0)")

    meets_min_confidence = ratio_at_least(
        col("baskets"), col("antecedent_baskets"), min_confidence
    )
    meets_min_lift = ratio_at_least(
        decimal_product("baskets", "all_baskets"),
        decimal_product("antecedent_baskets", "consequent_baskets"),
        min_lift,
    )
    return rules.filter(meets_min_confidence & meets_min_lift).selectExpr(
        "antecedent",
        "consequent",
        "baskets",
        "support",
        "baskets / antecedent_baskets AS confidence",
        "(baskets / antecedent_baskets) / (consequent_baskets / all_baskets) AS lift",
    )
