"""Combine a study's reports into a single long-format digest table."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


class DigestSection(NamedTuple):
    """One report to include in a digest. ``subject`` is a SQL expression that identifies each report row."""

    name: str
    report: DataFrame
    subject: str
    measures: Sequence[str]


def digest(sections: Iterable[DigestSection], name_column: str) -> DataFrame:
    """Unpivot and union the reports into one ``figure`` per section, ``subject`` and ``measure``, keeping nulls."""

    def unpivot_section(section: DigestSection) -> DataFrame:
        measure_exprs = (
            f"double({measure}) AS {measure}" for measure in section.measures
        )
        wide_df = section.report.selectExpr(
            f"string({section.subject}) AS subject", *measure_exprs
        )
        long_df = wide_df.unpivot(
            "subject", list(section.measures), "measure", "figure"
        )
        return long_df.select(lit(section.name).alias(name_column), "*")

    return reduce(DataFrame.union, map(unpivot_section, sections))
