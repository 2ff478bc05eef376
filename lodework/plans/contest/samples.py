"""Validation and reporting for the contest tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lodework.operators.classifier import feature_names
from lodework.operators.projection import Projection
from lodework.operators.ranking import with_row_number
from lodework.sources.readers import create_dataframe, read_input
from lodework.sources.schemas import TableSpec

KEY_COLUMN = "sample_id"
LABEL_COLUMN = "class_label"
NUM_FOLDS = 10


def read_samples(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read the ID, the label if the table has one, and all other columns as double features, regardless of name."""
    non_feature_columns = {
        name: sql_type
        for name, sql_type in table.columns.items()
        if name in (KEY_COLUMN, LABEL_COLUMN)
    }
    return read_input(
        spark,
        path,
        replace(table, columns=non_feature_columns),
        other_columns_as="double",
    )


def require_matching_features(train_df: DataFrame, test_df: DataFrame) -> list[str]:
    """Return the training feature names, raising ``ValueError`` if the test set has different features."""
    features = feature_names(train_df, KEY_COLUMN, LABEL_COLUMN)
    if mismatched_features := set(features) ^ set(
        feature_names(test_df, KEY_COLUMN, LABEL_COLUMN)
    ):
        raise ValueError(
            f"training and test rows differ in the features {sorted(mismatched_features)}"
        )
    return features


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test sets, tagging each row with its ``source``. Test rows have a null label."""
    tagged_train_df = train_df.withColumn("source", lit("train"))
    return tagged_train_df.unionByName(
        test_df.withColumn("source", lit("test")), allowMissingColumns=True
    )


def build_overview(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return each class's index and row count, along with the overall row, feature and class counts."""
    class_counts = with_row_number(
        train_df.groupBy(LABEL_COLUMN).count(), [LABEL_COLUMN], "class_no", start=0
    )
    return class_counts.selectExpr(
        LABEL_COLUMN, "int(class_no) AS class_no", "count AS class_rows"
    ).withColumns(
        {
            "train_rows": class_counts.select(F.sum("count")).scalar(),
            "test_rows": test_df.select(count("*")).scalar(),
            "features": lit(len(feature_names(train_df, KEY_COLUMN, LABEL_COLUMN))),
            "classes": class_counts.select(count("*").cast("int")).scalar(),
        }
    )


def mismatched_ids(test_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return the IDs found in only one table, with ``problem`` set to 'no_test_row' or 'not_in_template'."""
    joined_df = test_df.selectExpr(KEY_COLUMN, "true AS tested").join(
        template_df.selectExpr(KEY_COLUMN, "true AS wanted"), KEY_COLUMN, "full"
    )
    return joined_df.filter("tested IS NULL OR wanted IS NULL").selectExpr(
        KEY_COLUMN, "if(tested IS NULL, 'no_test_row', 'not_in_template') AS problem"
    )


def build_component_report(spark: SparkSession, projection: Projection) -> DataFrame:
    """Return each retained component's explained variance, individual and cumulative variance ratios, and loadings."""
    variance_ratios = projection.variances / projection.total_variance
    columns = (
        projection.variances,
        variance_ratios,
        variance_ratios.cumsum(),
        projection.loadings,
    )
    rows = [
        (component_no, *row)
        for component_no, row in enumerate(
            zip(*(column.tolist() for column in columns)), start=1
        )
    ]
    schema = """
        component_no int, explained_variance double, variance_share double, cumulative_share double,
        loadings array<double>
    """
    return create_dataframe(spark, rows, schema)
