"""DuckDB SQL equivalents of the upload queries. Each constant is named after the corresponding query."""

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_INTEGER_PATTERN = "[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = _INTEGER_PATTERN + "([.][0-9]+)?"

# Split each record into unquoted fields. The field list is null if the record's quoting is malformed.
_SPLIT_RECORDS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(raw_record || ',', '(?:{_FIELD_PATTERN},)+') THEN [
    if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(raw_record || ',', '{_FIELD_PATTERN},', 1)] END AS fields
FROM csv_records
"""


def _build_feed_sql(feed: str, num_fields: int, missing_markers: str) -> str:
    return f"""
    SELECT record_id, if(len(fields) = {num_fields}, 'ok', 'malformed') AS status,
           if(len(fields) = {num_fields}, [if(field IN ({missing_markers}), NULL, field) FOR field IN fields], NULL) AS f
    FROM ({_SPLIT_RECORDS_SQL}) WHERE feed = '{feed}' AND record_no > 0
    """


def _build_numeric_cast_sql(
    field_index: int, pattern: str = _DECIMAL_PATTERN, sql_type: str = "DOUBLE"
) -> str:
    return f"if(regexp_full_match(f[{field_index}], '{pattern}'), try_cast(f[{field_index}] AS {sql_type}), NULL)"


SURVEY_CSV_INGEST = f"""
SELECT record_id, status, f[1] AS gender_select, f[2] AS country, {_build_numeric_cast_sql(3, "[+-]?[0-9]{1,9}", "INT")} AS age,
       f[4] AS current_job_title_select, f[5] AS compensation_amount, f[6] AS compensation_currency, f[7] AS remarks
FROM ({_build_feed_sql("survey", 7, "''")})
"""

GAMES_CSV_INGEST = f"""
SELECT record_id, status, {_build_numeric_cast_sql(1, _INTEGER_PATTERN, "BIGINT")} AS sales_rank, f[2] AS game_name, f[3] AS platform,
       {_build_numeric_cast_sql(4)} AS release_year, f[5] AS genre, f[6] AS publisher, {_build_numeric_cast_sql(7)} AS na_sales,
       {_build_numeric_cast_sql(8)} AS eu_sales, {_build_numeric_cast_sql(9)} AS jp_sales, {_build_numeric_cast_sql(10)} AS other_sales, {_build_numeric_cast_sql(11)} AS global_sales
FROM ({_build_feed_sql("games", 11, "'', 'NA', 'N/A'")})
"""

CSV_TYPE_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, record_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS field
    FROM ({_SPLIT_RECORDS_SQL})
), headers AS (SELECT file_name, width, column_no, field AS column_name FROM cells WHERE record_no = 0),
body AS (SELECT *, if(field IN ('', 'NA', 'N/A'), NULL, field) AS given FROM cells WHERE record_no <> 0)
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(given, '{_INTEGER_PATTERN}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(given, '{_DECIMAL_PATTERN}')) THEN 'double' ELSE 'string' END AS inferred_type,
       count(given) AS present, count(field) - count(given) AS missing
FROM headers LEFT JOIN body USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
"""
