import pytest

from lodework.operators.lookups import collect_if_small


def test_collect_if_small_rejects_wide_rows_without_collecting(spark, monkeypatch):
    wide_df = spark.range(50).selectExpr(
        "id", "array(named_struct('text', repeat('x', 1000000))) AS nested"
    )
    monkeypatch.setattr(
        type(wide_df), "toArrow", lambda _: pytest.fail("the rows were fetched")
    )
    assert collect_if_small(wide_df) is None
