"""DuckDB SQL equivalents of the survey queries. Each constant is named after the corresponding query."""

from lodework.plans.digest_sql import build_digest_sql

GENDERS = {
    "male": "Male",
    "female": "Female",
    "nonbinary": "Non-binary, genderqueer, or gender non-conforming",
    "different": "A different identity",
}

_IS_NAMED = f"gender IN {tuple(GENDERS.values())}"
_BARE_AMOUNT = (
    "regexp_replace(replace(compensation_amount, ',', ''), '^ +| +$', '', 'g')"
)
_AMOUNT = f"""
CASE WHEN regexp_full_match({_BARE_AMOUNT}, '[+-]?[0-9]{{1,18}}([.][0-9]*)?')
     THEN try_cast(split_part({_BARE_AMOUNT}, '.', 1) AS BIGINT) END
"""


def _build_dollar_label_sql(amount: str) -> str:
    return f"'$' || format('{{:,}}', {amount})"


def _build_median_ranking_sql(group_col: str) -> str:
    return f"""
    SELECT *, {_build_dollar_label_sql("median_pay")} AS median_label,
           row_number() OVER (ORDER BY median_pay DESC, {group_col})::INT AS place
    FROM (SELECT {group_col}, count(*) AS responses, round(median(pay_usd))::BIGINT AS median_pay
          FROM ({SURVEY_PAY_USD}) WHERE {group_col} IS NOT NULL GROUP BY ALL)
    """


def build_pay_usd_sql(*columns: str) -> str:
    """Build the query for responses with pay in US dollars, plus the given ``columns`` from the raw table."""
    return f"""
    SELECT {_CLEAN_COLUMNS}, compensation * exchange_rate AS pay_usd, {", ".join(columns)}
    FROM survey_responses JOIN conversion_rates ON coalesce(compensation_currency, 'Unmentioned') = origin_country
    """


_CLEAN_COLUMNS = f"""
response_id, coalesce(gender_select, 'Unmentioned') AS gender, coalesce(country, 'Unmentioned') AS country, age,
current_job_title_select AS job, greatest(coalesce({_AMOUNT}, 0), 0) AS compensation,
coalesce(compensation_currency, 'Unmentioned') AS currency
"""

SURVEY_CLEAN = f"SELECT {_CLEAN_COLUMNS} FROM survey_responses"

SURVEY_PAY_USD = build_pay_usd_sql()

SURVEY_DESCRIBE = f"""
WITH staged AS (
    SELECT 'before' AS stage, if(compensation_amount IS NULL, 0, {_AMOUNT}) AS compensation,
           compensation_currency AS currency, gender_select AS gender
    FROM survey_responses
    UNION ALL SELECT 'after', compensation, currency, gender FROM ({SURVEY_CLEAN})
), stages AS (FROM (VALUES ('before'), ('after')) AS names(stage) LEFT JOIN staged USING (stage))
SELECT stage, 'compensation' AS column_name, count(compensation) AS non_null, avg(compensation) AS mean,
       stddev_samp(compensation) AS std_dev,
       min(compensation)::VARCHAR AS minimum, max(compensation)::VARCHAR AS maximum
FROM stages GROUP BY stage
UNION ALL SELECT stage, 'currency', count(currency), NULL, NULL, min(currency), max(currency) FROM stages GROUP BY stage
UNION ALL SELECT stage, 'gender', count(gender), NULL, NULL, min(gender), max(gender) FROM stages GROUP BY stage
"""

SURVEY_UNCONVERTED_CURRENCIES = f"""
SELECT currency, count(*) AS responses, count(*) FILTER (compensation > 0) AS with_pay,
       count(*) / (SELECT count(*) FROM survey_responses) AS input_share
FROM ({SURVEY_CLEAN}) WHERE currency NOT IN (SELECT origin_country FROM conversion_rates) GROUP BY currency
"""

SURVEY_SQL_VIEWS = f"""
SELECT gender, count(*) AS responses, round(avg(pay_usd))::BIGINT AS mean_pay FROM ({SURVEY_PAY_USD}) GROUP BY gender
"""

GENDER_SPLIT_BY_COUNTRY = f"""
SELECT country, {", ".join(f"count(*) FILTER (gender = '{answer}') AS {name}" for name, answer in GENDERS.items())},
       count(*) FILTER ({_IS_NAMED}) AS total
FROM ({SURVEY_CLEAN}) GROUP BY country
"""

GENDER_SHARE_BY_COUNTRY = f"""
SELECT country, {", ".join(f"round({name} / nullif(total, 0) * 100)::INT AS {name}_pct" for name in GENDERS)},
       {", ".join(f"{name}_pct || '%' AS {name}_label" for name in GENDERS)}
FROM ({GENDER_SPLIT_BY_COUNTRY})
"""


def _build_gender_pay_sql(condition: str) -> str:
    return f"""
    SELECT *, {_build_dollar_label_sql("mean_pay")} AS mean_label, {_build_dollar_label_sql("median_pay")} AS median_label,
           row_number() OVER (ORDER BY mean_pay DESC, gender)::INT AS place
    FROM (SELECT gender, count(*) AS responses, round(avg(pay_usd))::BIGINT AS mean_pay,
                 round(median(pay_usd))::BIGINT AS median_pay
          FROM ({SURVEY_PAY_USD}) WHERE {condition} GROUP BY gender)
    """


GENDER_PAY_REPORT = _build_gender_pay_sql(_IS_NAMED)

GENDER_STATED_PAY_REPORT = _build_gender_pay_sql(f"{_IS_NAMED} AND compensation > 0")

GENDER_MEDIAN_TABLE = f"SELECT gender, median_pay FROM ({GENDER_PAY_REPORT})"

AGE_PAY_CORRELATION = f"""
SELECT count(*) AS pairs, CASE WHEN min(age) < max(age) AND min(pay) < max(pay) THEN corr(age, pay) END AS correlation
FROM (SELECT age, round(pay_usd) AS pay FROM ({SURVEY_PAY_USD}) WHERE age IS NOT NULL)
"""

US_PAY_BY_AGE_DECADE = f"""
SELECT decade, decade || 's' AS decade_label, responses, mean_pay, {_build_dollar_label_sql("mean_pay")} AS mean_label
FROM (SELECT age // 10 * 10 AS decade, count(*) AS responses, round(avg(pay_usd))::BIGINT AS mean_pay
      FROM ({SURVEY_PAY_USD}) WHERE country = 'United States' AND age >= 10 GROUP BY ALL)
"""

JOB_MEDIAN_PAY = _build_median_ranking_sql("job")

COUNTRY_MEDIAN_PAY = _build_median_ranking_sql("country")

GENDER_PAY_RANKING = f"""
SELECT gender, row_number() OVER (PARTITION BY gender ORDER BY pay_usd DESC, response_id) AS row_no,
       response_id, pay_usd
FROM ({SURVEY_PAY_USD}) WHERE {_IS_NAMED}
"""

JOB_PAY_NUMBERING = f"""
SELECT row_no, job, row_number() OVER (PARTITION BY job ORDER BY row_no) AS row_in_job, response_id, pay_usd
FROM (SELECT *, row_number() OVER (ORDER BY job, pay_usd, response_id) AS row_no
      FROM ({SURVEY_PAY_USD}) WHERE job IS NOT NULL)
"""

COUNTRY_MIDDLE_ROWS = f"""
SELECT row_no, country, count(*) OVER own AS responses, min(row_no) OVER own - 1 AS rows_before, response_id, pay_usd
FROM (SELECT *, row_number() OVER (ORDER BY country, pay_usd, response_id) AS row_no FROM ({SURVEY_PAY_USD}))
WINDOW own AS (PARTITION BY country)
QUALIFY abs(row_no - rows_before - (responses + 1) / 2) < 1
"""

GENDER_PAY_GAP_BY_COUNTRY_JOB = f"""
SELECT country, job,
       count(*) FILTER (gender = 'Male') AS male_responses, count(*) FILTER (gender = 'Female') AS female_responses,
       median(pay_usd) FILTER (gender = 'Male') AS male_median,
       median(pay_usd) FILTER (gender = 'Female') AS female_median,
       female_median / nullif(male_median, 0) AS pay_ratio
FROM ({SURVEY_PAY_USD}) WHERE job IS NOT NULL AND gender IN ('Male', 'Female') GROUP BY country, job
"""

PAY_BY_EDUCATION_AND_SATISFACTION = " UNION ALL ".join(f"""
    SELECT '{factor}' AS factor, coalesce({factor}::VARCHAR, 'Unmentioned') AS factor_value, count(*) AS responses,
           round(avg(pay_usd))::BIGINT AS mean_pay, round(median(pay_usd))::BIGINT AS median_pay
    FROM ({build_pay_usd_sql(factor)}) GROUP BY ALL
    """ for factor in ("formal_education", "job_satisfaction"))

GENDER_PAY_OUTLIER_EFFECT = f"""
WITH paid AS (FROM ({SURVEY_PAY_USD}) WHERE {_IS_NAMED}),
quartiles AS (SELECT gender, quantile_cont(pay_usd, 0.25) AS q1, quantile_cont(pay_usd, 0.75) AS q3
              FROM paid GROUP BY gender),
judged AS (SELECT *, greatest(q1 - pay_usd, pay_usd - q3) > 1.5 * (q3 - q1) + 1e-6 AS outlier
           FROM paid JOIN quartiles USING (gender))
SELECT gender, count(*) AS responses, q1, q3, count(*) FILTER (outlier) AS outliers, avg(pay_usd) AS mean_all,
       avg(pay_usd) FILTER (NOT outlier) AS mean_inliers
FROM judged GROUP BY ALL
"""

SURVEY_DISPARITY_STUDY = build_digest_sql(
    [
        (
            "gender_split_by_country",
            GENDER_SPLIT_BY_COUNTRY,
            "country",
            "male female nonbinary different",
        ),
        (
            "gender_share_by_country",
            GENDER_SHARE_BY_COUNTRY,
            "country",
            "male_pct female_pct nonbinary_pct different_pct",
        ),
        (
            "gender_pay_report",
            GENDER_PAY_REPORT,
            "gender",
            "responses mean_pay median_pay",
        ),
        ("age_pay_correlation", AGE_PAY_CORRELATION, "'all'", "correlation"),
        ("us_pay_by_age_decade", US_PAY_BY_AGE_DECADE, "decade_label", "mean_pay"),
        ("job_median_pay", JOB_MEDIAN_PAY, "job", "median_pay"),
        ("country_median_pay", COUNTRY_MEDIAN_PAY, "country", "median_pay"),
    ]
)
