"""DuckDB SQL equivalents of the exact game queries. Each constant is named after the query it reimplements."""

from itertools import combinations, product

from lodework.plans.digest_sql import build_digest_sql

ATTRIBUTES = ("genre", "platform", "publisher")
REGIONS = ("na_sales", "eu_sales", "jp_sales", "other_sales")
STANDING_CENTRES = ((0.2, 0.1, 0.1, 0.05), (3.0, 1.5, 0.5, 0.5), (15.0, 9.0, 3.0, 2.75))

_UNION = " UNION ALL "
_SALES = (*REGIONS, "global_sales")

GAMES_CLEAN = f"""
SELECT sales_rank, platform, coalesce(release_year, (SELECT avg(release_year) FROM game_sales)) AS release_year, genre,
       coalesce(publisher, '') AS publisher, {", ".join(_SALES)}
FROM game_sales
"""

GAMES_NULL_COUNTS = _UNION.join(f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows, 11 AS total_columns,
           count(*) - count(raw.{column}) AS nulls_before, count(*) - count(cleaned.{column}) AS nulls_after
    FROM game_sales AS raw JOIN ({GAMES_CLEAN}) AS cleaned USING (sales_rank)
    """ for column in (*ATTRIBUTES, "release_year", *_SALES))

GAMES_DROP_DUPLICATES = f"""
SELECT min(sales_rank) AS sales_rank, * EXCLUDE (sales_rank), count(*) AS copies FROM ({GAMES_CLEAN}) GROUP BY ALL
"""

GAMES_DUPLICATE_COUNT = f"""
SELECT rows_before, rows_before - rows_after AS duplicate_rows, rows_after
FROM (SELECT (SELECT count(*) FROM game_sales) AS rows_before, count(*) AS rows_after FROM ({GAMES_DROP_DUPLICATES}))
"""

GAMES_NUMERIC_SUMMARY = _UNION.join(f"""
    SELECT '{column}' AS column_name, count({column}) AS non_null, avg({column}) AS mean,
           stddev_samp({column}) AS std_dev, min({column}) AS minimum, max({column}) AS maximum
    FROM ({GAMES_CLEAN})
    """ for column in ("release_year", *_SALES))

GAMES_VALUE_COUNTS = f"""
SELECT attribute, attribute_value, count(*) AS games,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, attribute_value)::INT AS place
FROM ({GAMES_CLEAN}) UNPIVOT (attribute_value FOR attribute IN (genre, platform, publisher))
GROUP BY attribute, attribute_value
"""

GAMES_TOP_VALUES = f"""
SELECT attribute, place, attribute_value, games FROM ({GAMES_VALUE_COUNTS})
WHERE attribute = 'publisher' AND place <= 30 OR attribute = 'platform' AND place <= 22
"""

GAMES_HEAD_AND_TAIL = """
SELECT side, row_number() OVER (PARTITION BY side ORDER BY sales_rank)::INT AS place, * EXCLUDE (side)
FROM ((SELECT 'head' AS side, * FROM game_sales ORDER BY sales_rank LIMIT 15)
      UNION ALL (SELECT 'tail', * FROM game_sales ORDER BY sales_rank DESC LIMIT 26))
"""

REGIONAL_COVARIANCE_CORRELATION = _UNION.join(f"""
    SELECT '{a}' AS region_a, '{b}' AS region_b, count(*) AS pairs, covar_samp({a}, {b}) AS covariance,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM game_sales WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a, b in product(REGIONS, repeat=2))

GAMES_YEAR_HISTOGRAM = f"""
WITH years AS (SELECT release_year AS y FROM ({GAMES_CLEAN})),
span AS (SELECT if(min(y) = max(y), 0.5, 0) AS pad, min(y) - pad AS low, max(y) + pad AS high, unnest(range(4)) AS bin
         FROM years HAVING count(y) > 0),
bins AS (SELECT bin::INT AS bin_no, low + bin * (high - low) / 4 AS lower_edge,
                low + (bin + 1) * (high - low) / 4 AS upper_edge FROM span)
SELECT *, (SELECT count(*) FROM years WHERE y >= lower_edge AND (y < upper_edge OR bin_no = 3)) AS games FROM bins
"""

_FENCED_SALES = f"""
WITH sales AS (FROM game_sales UNPIVOT (amount FOR region IN ({", ".join(REGIONS)})))
SELECT *, CASE WHEN amount < q1 - 1.5 * (q3 - q1) - 1e-9 THEN q1 - 1.5 * (q3 - q1)
               WHEN amount > q3 + 1.5 * (q3 - q1) + 1e-9 THEN q3 + 1.5 * (q3 - q1) END AS fence
FROM sales JOIN (SELECT region, quantile_cont(amount, 0.25) AS q1, median(amount) AS q2,
                        quantile_cont(amount, 0.75) AS q3 FROM sales GROUP BY region) USING (region)
"""

REGIONAL_BOX_STATS = f"""
SELECT region, count(*) AS games, q1, q2, q3, min(amount) FILTER (fence IS NULL) AS low_whisker,
       max(amount) FILTER (fence IS NULL) AS high_whisker, count(fence) AS outliers
FROM ({_FENCED_SALES}) GROUP BY ALL
"""

REGIONAL_OUTLIER_GAMES = f"""
SELECT sales_rank, region, game_name, amount, fence FROM ({_FENCED_SALES}) WHERE fence IS NOT NULL
"""

REGIONAL_PAIR_DENSITY = f"""
WITH binned AS (
    SELECT sales_rank, region, min(amount) OVER own AS low, max(amount) OVER own AS high,
           if(low = high, 25, least(floor(50 * (amount - low) / (high - low) + 1e-9), 49))::INT AS bin
    FROM game_sales UNPIVOT (amount FOR region IN ({", ".join(REGIONS)})) WINDOW own AS (PARTITION BY region)
)
SELECT a.region AS region_a, b.region AS region_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS games
FROM binned AS a JOIN binned AS b USING (sales_rank)
WHERE (a.region, b.region) IN {tuple(combinations(REGIONS, 2))} GROUP BY ALL
"""

REGIONAL_SALES_BY_DECADE = f"""
SELECT (floor(release_year / 10) * 10)::INT AS decade, count(*) AS games,
       {", ".join(f"sum(coalesce({column}, 0)) AS {column.removesuffix('sales')}total" for column in _SALES)}
FROM ({GAMES_CLEAN}) WHERE release_year IS NOT NULL GROUP BY ALL
"""

GAMES_ONE_HOT = f"""
WITH ones AS (
    SELECT sales_rank, attribute || '_' || attribute_value AS indicator,
           dense_rank() OVER (ORDER BY attribute, attribute_value)::INT - 1 AS place
    FROM ({GAMES_CLEAN}) UNPIVOT (attribute_value FOR attribute IN (genre, platform, publisher))
)
SELECT sales_rank, list(place ORDER BY place) AS positions, list(indicator ORDER BY place) AS indicator_names,
       (SELECT max(place) + 1 FROM ones) AS width
FROM ones GROUP BY sales_rank
"""

_DISTANCES = ", ".join(
    " + ".join(
        f"({region} - {coordinate}e0) * ({region} - {coordinate}e0)"
        for region, coordinate in zip(REGIONS, centre)
    )
    for centre in STANDING_CENTRES
)
_TIERED = f"""
SELECT *, [{_DISTANCES}] AS distances, list_min(distances) AS squared_distance,
       if(squared_distance IS NULL, NULL, list_position(distances, squared_distance) - 1) AS cluster_no
FROM ({GAMES_CLEAN})
"""

GAMES_NEAREST_CENTRE = (
    f"SELECT sales_rank, cluster_no, squared_distance FROM ({_TIERED})"
)

CLUSTER_SALES_PROFILE = f"""
SELECT cluster_no, region, count(*) AS games, min(amount) AS min_sales, median(amount) AS median_sales,
       avg(amount) AS mean_sales, max(amount) AS max_sales
FROM ({_TIERED}) UNPIVOT (amount FOR region IN ({", ".join(REGIONS)})) WHERE cluster_no IS NOT NULL GROUP BY ALL
"""

CLUSTER_REGIONAL_FIT = f"""
SELECT region, count(*) AS games,
       if(min(amount) < max(amount), var_pop(tier_mean) / var_pop(amount), NULL) AS explained_share
FROM (SELECT *, avg(amount) OVER (PARTITION BY region, cluster_no) AS tier_mean
      FROM ({_TIERED}) UNPIVOT (amount FOR region IN ({", ".join(REGIONS)})) WHERE cluster_no IS NOT NULL)
GROUP BY region
"""

CLUSTER_CATEGORY_PROFILE = f"""
SELECT attribute, attribute_value, tier AS cluster_no, count(*) FILTER (own_tier = tier) AS games
FROM (SELECT attribute, attribute_value, cluster_no AS own_tier, unnest([0, 1, 2]) AS tier
      FROM ({_TIERED}) UNPIVOT (attribute_value FOR attribute IN (genre, platform, publisher)))
WHERE own_tier IS NOT NULL GROUP BY ALL
"""

LEADING_GAMES_PUBLISHER_CLUSTERS = f"""
SELECT publisher, tier AS cluster_no, count(*) FILTER (own_tier = tier) AS games,
       min(sales_rank) FILTER (own_tier = tier) AS best_rank
FROM (SELECT publisher, sales_rank, cluster_no AS own_tier, unnest([0, 1, 2]) AS tier
      FROM (FROM ({_TIERED}) ORDER BY sales_rank LIMIT 300))
WHERE own_tier IS NOT NULL GROUP BY ALL
"""

_ALL_ITEMSETS = _UNION.join(f"""
    SELECT [{", ".join(f"'{column}=' || {column}" for column in columns)}] AS items, count(*) AS games,
           count(*) FILTER (cluster_no > 0) AS hits
    FROM tiered WHERE {" AND ".join(f"{column} IS NOT NULL" for column in columns)} GROUP BY ALL
    """ for size in (1, 2, 3) for columns in combinations(ATTRIBUTES, size))
_FREQUENT = f"""
WITH tiered AS ({_TIERED})
SELECT *, array_to_string(items, ' | ') AS itemset
FROM (SELECT *, (SELECT count(*) FROM tiered) AS n, (SELECT count(*) FROM tiered WHERE cluster_no > 0) AS all_hits
      FROM ({_ALL_ITEMSETS}))
WHERE games * 10000 >= 6 * n
"""

GAMES_FREQUENT_ITEMSETS = f"""
SELECT itemset, len(items)::INT AS item_count, games, games / n AS support FROM ({_FREQUENT})
"""

GAMES_ASSOCIATION_RULES = f"""
WITH frequent AS ({_FREQUENT})
SELECT a.itemset AS antecedent, c.itemset AS consequent, whole.games, whole.games / whole.n AS support,
       whole.games / a.games AS confidence, confidence / (c.games / whole.n) AS lift
FROM frequent AS whole
JOIN frequent AS a ON len(a.items) < len(whole.items) AND list_has_all(whole.items, a.items)
JOIN frequent AS c ON c.items = [item FOR item IN whole.items IF NOT list_contains(a.items, item)]
WHERE whole.games * 10 >= 6 * a.games AND whole.games * whole.n * 10 >= 2 * a.games * c.games
"""

TOP_SELLER_COMBINATIONS = f"""
SELECT itemset, games, hits, hits / games AS hit_share, hit_share / (nullif(all_hits, 0) / n) AS lift FROM ({_FREQUENT})
"""


def _build_concentration_sql(group_col: str, attribute_col: str) -> str:
    return f"""
    SELECT {group_col}, sum(count(*)) OVER own::BIGINT AS games, count(*) OVER own AS distinct_values,
           {attribute_col} AS leading_value, count(*) / games AS leading_share
    FROM game_sales WHERE {group_col} IS NOT NULL AND {attribute_col} IS NOT NULL GROUP BY {group_col}, {attribute_col}
    WINDOW own AS (PARTITION BY {group_col})
    QUALIFY row_number() OVER (PARTITION BY {group_col} ORDER BY count(*) DESC, {attribute_col}) = 1
    """


PUBLISHER_GENRE_FOCUS = _build_concentration_sql("publisher", "genre")

PLATFORM_PUBLISHER_RELIANCE = _build_concentration_sql("platform", "publisher")

GAMES_EXPLORATION_STUDY = build_digest_sql(
    [
        (
            "games_null_counts",
            GAMES_NULL_COUNTS,
            "column_name",
            "nulls_before nulls_after",
        ),
        (
            "games_duplicate_count",
            GAMES_DUPLICATE_COUNT,
            "'all'",
            "rows_before duplicate_rows rows_after",
        ),
        (
            "games_numeric_summary",
            GAMES_NUMERIC_SUMMARY,
            "column_name",
            "mean std_dev minimum maximum",
        ),
        (
            "games_value_counts",
            GAMES_VALUE_COUNTS,
            "attribute || '|' || attribute_value",
            "games",
        ),
        (
            "regional_covariance_correlation",
            REGIONAL_COVARIANCE_CORRELATION,
            "region_a || '|' || region_b",
            "covariance correlation",
        ),
        ("games_year_histogram", GAMES_YEAR_HISTOGRAM, "bin_no", "games"),
        (
            "regional_box_stats",
            REGIONAL_BOX_STATS,
            "region",
            "q1 q2 q3 low_whisker high_whisker outliers",
        ),
    ]
)
