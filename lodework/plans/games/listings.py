"""Column definitions and cleaning steps for the game sales table."""

from pyspark.sql import DataFrame

from lodework.operators.cleaning import fill_with_mean

KEY_COLUMN = "sales_rank"
ATTRIBUTES = ("genre", "platform", "publisher")
REGIONS = ("na_sales", "eu_sales", "jp_sales", "other_sales")
FILLED_COLUMNS = ("release_year", "publisher")


def fill_missing_publisher(games: DataFrame) -> DataFrame:
    """Fill null publishers with an empty string. Queries that do not use the release year need no other cleaning."""
    return games.fillna({"publisher": ""})


def clean_games(games: DataFrame) -> DataFrame:
    """Drop the title, impute missing years with the mean and fill null publishers with an empty string."""
    return fill_missing_publisher(
        fill_with_mean(games.drop("game_name"), ["release_year"])
    )


def unpivot_regional_sales(games: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the regional sales columns into one row per game and ``region``, with the sales in ``amount``."""
    return games.unpivot(list(id_columns), list(REGIONS), "region", "amount")
