"""Reference DuckDB SQL for each stream's expected output after all input is processed, named after its query."""

from lodework.plans.abstracts.sql import ABSTRACTS_VOCABULARY
from lodework.plans.survey.sql import GENDER_SPLIT_BY_COUNTRY, build_pay_usd_sql

STREAM_SURVEY_PAY_INGEST = (
    f"SELECT DISTINCT * FROM ({build_pay_usd_sql('submitted_at')})"
)

STREAM_GENDER_SPLIT_UPSERT = GENDER_SPLIT_BY_COUNTRY

STREAM_DAILY_PAY = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day, gender, count(*) AS responses,
       avg(pay_usd) AS mean_pay_usd
FROM ({build_pay_usd_sql("submitted_at")}) WHERE submitted_at IS NOT NULL GROUP BY ALL
"""

STREAM_VOCABULARY = f"SELECT word, word_count FROM ({ABSTRACTS_VOCABULARY})"
