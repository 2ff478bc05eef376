from pyspark.sql import Window
from pyspark.sql.functions import count, desc, row_number, spark_partition_id

from lodework.operators.ranking import with_row_number, with_group_row_number
from tests.support import assert_same_rows


def test_row_numbers_match_window_functions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 10, 3), 1) AS team", "hash(id) % 20 AS score"
    )
    order_by = [desc("score"), "id"]
    team_window = Window.partitionBy("team")
    expected_df = df.withColumns(
        {
            "row_no": row_number()
            .over(Window.orderBy("team", *order_by))
            .cast("bigint"),
            "group_rows": count("*").over(team_window),
            "row_in_group": row_number()
            .over(team_window.orderBy(*order_by))
            .cast("bigint"),
        }
    )
    assert_same_rows(with_group_row_number(df, ["team"], order_by), expected_df)


def test_duplicate_rows_are_distributed_across_partitions(spark, many_partitions):
    skewed_df = spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 7) AS value"
    )
    numbered_df = with_row_number(skewed_df, ["value"]).withColumn(
        "task", spark_partition_id()
    )
    result = numbered_df.toPandas().sort_values("row_no")
    assert list(result.row_no) == list(range(1, 4001))
    assert result.value.is_monotonic_increasing
    assert result.task.value_counts().max() < 1000
