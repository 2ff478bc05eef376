"""DuckDB reference SQL for a study's long-format digest."""

from collections.abc import Iterable


def build_digest_sql(sections: Iterable[tuple[str, str, str, str]]) -> str:
    """Build the digest query from ``(name, report SQL, subject expression, space-separated measures)`` tuples."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS report, ({subject})::VARCHAR AS subject, unnest({measures.split()}) AS measure,
               unnest([{", ".join(f"{measure}::DOUBLE" for measure in measures.split())}]) AS figure
        FROM ({report_sql})
        """ for name, report_sql, subject, measures in sections)
