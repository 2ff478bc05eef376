"""One-vs-rest decision trees that predict an attribute value, such as the Action genre, from the other attributes."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from lodework.operators import trees
from lodework.operators.encoding import prefixed_values
from lodework.operators.sampling import (
    balanced_sample_conditions,
    holdout_conditions,
    train_test_split,
    undersample,
)
from lodework.plans.games.listings import ATTRIBUTES, KEY_COLUMN
from lodework.sources.readers import create_dataframe
from lodework.workspace import checkpoint

MAX_DEPTH = 5
TEST_FRACTION = 0.3


class ClassificationTarget(NamedTuple):
    """The attribute value that defines a tree's positive class.

    ``with_siblings`` adds the one-hot indicators of the attribute's other values as features. Each one implies a
    negative label, so they leak the target and inflate accuracy.
    """

    attribute: str
    value: str | None
    with_siblings: bool = False

    def holds(self) -> Column:
        return coalesce(col(self.attribute) == self.value, lit(False))

    def indicators(self) -> Column:
        features = prefixed_values(
            [
                name
                for name in ATTRIBUTES
                if name != self.attribute or self.with_siblings
            ]
        )
        return (
            array_remove(features, f"{self.attribute}_{self.value}")
            if self.with_siblings
            else features
        )


ACTION_TARGET = ClassificationTarget("genre", "Action")


def select_top_targets(combination_counts_df: DataFrame) -> list[ClassificationTarget]:
    """Return targets for the Action genre and the most frequent platform and publisher.

    Expects the output of ``count_attribute_combinations``. Ties are broken by name.
    """
    unpivoted_df = combination_counts_df.unpivot(
        "baskets", ["platform", "publisher"], "attribute", "value"
    ).dropna()
    counts_df = unpivoted_df.groupBy("attribute", "value").agg(
        F.sum("baskets").alias("games")
    )
    top_values = dict(
        counts_df.groupBy("attribute")
        .agg(expr("min_by(value, struct(-games, value))"))
        .collect()
    )
    return [
        ACTION_TARGET,
        *(
            ClassificationTarget(attribute, top_values.get(attribute))
            for attribute in ("platform", "publisher")
        ),
    ]


def build_tree_node_table(
    games_df: DataFrame, target: ClassificationTarget
) -> DataFrame:
    """Fit a tree on all rows and return its nodes, with each split's ``indicator`` and information ``gain`` in bits."""
    node_rows = [
        (node.node_no, node.depth, node.rows, node.positives, node.indicator, node.gain)
        for node in _fit_tree(games_df, target)
    ]
    schema = "node_no int, depth int, games bigint, positives bigint, indicator string, gain double"
    return create_dataframe(games_df.sparkSession, node_rows, schema)


def fit_and_predict_balanced(
    games_df: DataFrame, target: ClassificationTarget, seed: int
) -> DataFrame:
    """Balance the classes, split into train and test sets, fit on the training set and predict on both."""
    split_df = train_test_split(
        undersample(games_df, target.holds(), KEY_COLUMN, seed),
        TEST_FRACTION,
        KEY_COLUMN,
        seed,
    )
    nodes = _fit_tree(split_df.filter("split = 'train'"), target)
    encoded_df = split_df.withColumns(
        {"tree_no": lit(0), "indicators": target.indicators()}
    )
    return trees.predict(encoded_df, nodes).select(
        KEY_COLUMN, "split", target.holds().cast("int").alias("target"), "prediction"
    )


def compare_targets(
    games_df: DataFrame, targets: list[ClassificationTarget], seed: int
) -> DataFrame:
    """Fit and evaluate one tree per target on a balanced train/test split. All targets share the same input scans."""
    targets_by_tree = dict(enumerate(targets))
    counts_df = checkpoint(_count_train_test_rows(games_df, targets_by_tree, seed))
    train_df = counts_df.filter("train_rows > 0").selectExpr(
        "*", "train_rows AS rows", "train_rows * target AS positives"
    )
    scores_df = (
        trees.predict(counts_df, trees.fit_trees(train_df, MAX_DEPTH))
        .groupBy("tree_no")
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("test_rows").alias("test_rows"),
            expr("sum(if(prediction = target, test_rows, 0)) AS correct"),
        )
    )
    schema = "tree_no int, attribute string, target_value string, with_siblings boolean"
    targets_df = create_dataframe(
        games_df.sparkSession,
        [(tree_no, *target) for tree_no, target in targets_by_tree.items()],
        schema,
    )
    return (
        targets_df.join(scores_df, "tree_no", "left")
        .fillna(0)
        .selectExpr(
            *targets_df.columns[1:],
            "train_rows + test_rows AS balanced_rows",
            "train_rows",
            "test_rows",
            "correct",
            "try_divide(correct, test_rows) AS accuracy",
        )
    )


def _fit_tree(games_df: DataFrame, target: ClassificationTarget) -> list[trees.Node]:
    counts_df = games_df.groupBy(*ATTRIBUTES).count()
    train_df = counts_df.groupBy(
        lit(0).alias("tree_no"), target.indicators().alias("indicators")
    ).agg(
        F.sum("count").alias("rows"),
        F.sum(counts_df["count"] * target.holds().cast("int")).alias("positives"),
    )
    return trees.fit_trees(train_df, MAX_DEPTH)


def _count_train_test_rows(
    games_df: DataFrame, targets: Mapping[str, ClassificationTarget], seed: int
) -> DataFrame:
    """Count the balanced sample's ``train_rows`` and ``test_rows`` per ``tree_no``, ``indicators`` and ``target``."""
    is_sampled = balanced_sample_conditions(
        games_df,
        {tree_no: target.holds() for tree_no, target in targets.items()},
        KEY_COLUMN,
        seed,
    )
    is_test = holdout_conditions(games_df, is_sampled, TEST_FRACTION, KEY_COLUMN, seed)
    tree_structs = [
        struct(
            lit(tree_no).alias("tree_no"),
            target.indicators().alias("indicators"),
            target.holds().cast("int").alias("target"),
            count_if(is_sampled[tree_no] & ~is_test[tree_no]).alias("train_rows"),
            count_if(is_test[tree_no]).alias("test_rows"),
        )
        for tree_no, target in targets.items()
    ]
    return (
        games_df.groupBy(*ATTRIBUTES)
        .agg(array(tree_structs).alias("trees"))
        .select(inline("trees"))
        .filter("train_rows + test_rows > 0")
        .groupBy("tree_no", "indicators", "target")
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("test_rows").alias("test_rows"),
        )
    )
