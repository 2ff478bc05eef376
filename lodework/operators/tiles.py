"""Grid partitioning of skewed cells, so that comparisons of query rows with indexed rows run in bounded-size tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from lodework.operators.lookups import lookup_join
from lodework.workspace import checkpoint


def cut_into_tiles(visits: DataFrame, key: str, size: int) -> DataFrame:
    """Split each oversized ``cell`` into a grid of tiles of about ``size`` query rows by ``size`` indexed rows.

    Each row of ``visits`` is a query row (``seeker``), an indexed row (``filed``) or both. Query rows are replicated
    to every ``tile`` in one grid row and indexed rows to every tile in one grid column, so each query/indexed pair
    within a cell is compared exactly once.
    """
    grid_sizes = visits.groupBy("cell").agg(
        expr(f"greatest(ceil(count_if(seeker) / {size}), 1) AS height"),
        expr(f"greatest(ceil(count_if(filed) / {size}), 1) AS breadth"),
    )
    return partition_into_grids(visits, grid_sizes, "cell", key)


def partition_into_grids(
    visits: DataFrame, grid_sizes: DataFrame, group_column: str, key: str
) -> DataFrame:
    """Like ``cut_into_tiles``, but ``grid_sizes`` gives the ``height`` and ``breadth`` in tiles per ``group_column``."""
    row_tiles_sql = "if(seeker, sequence(grid_row * breadth, (grid_row + 1) * breadth - 1), array())"
    column_tiles_sql = (
        "if(filed, sequence(grid_column, height * breadth - 1, breadth), array())"
    )
    return (
        lookup_join(
            visits,
            checkpoint(grid_sizes.filter("height > 1 OR breadth > 1")),
            group_column,
            "left",
        )
        .fillna(1, ["height", "breadth"])
        .withColumns(
            {
                "grid_row": pmod(xxhash64(key), "height"),
                "grid_column": pmod(xxhash64(key), "breadth"),
            }
        )
        .withColumn(
            "tile", expr(f"explode(array_union({row_tiles_sql}, {column_tiles_sql}))")
        )
        .withColumn("filed", expr("filed AND tile % breadth = grid_column"))
        .withColumn("seeker", expr("seeker AND tile DIV breadth = grid_row"))
        .select(*visits.columns, "tile")
    )
