"""DuckDB reference SQL for the exact contest queries. Each constant is named after the query that it validates."""

_FEATURES = [f"f{index:02d}" for index in range(32)]

SAMPLES_OVERVIEW = f"""
SELECT class_label, row_number() OVER (ORDER BY class_label)::INT - 1 AS class_no, count(*) AS class_rows,
       (SELECT count(*) FROM train_samples) AS train_rows, (SELECT count(*) FROM test_samples) AS test_rows,
       {len(_FEATURES)} AS features, count(*) OVER ()::INT AS classes
FROM train_samples GROUP BY class_label
"""

SUBMISSION_ID_CHECK = """
SELECT sample_id, 'no_test_row' AS problem FROM submission_template ANTI JOIN test_samples USING (sample_id)
UNION ALL SELECT sample_id, 'not_in_template' FROM test_samples ANTI JOIN submission_template USING (sample_id)
"""

FEATURES_STANDARDIZE = f"""
WITH cells AS (
    FROM (SELECT 'train' AS source, * FROM train_samples UNION ALL BY NAME SELECT 'test' AS source, * FROM test_samples)
    UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(_FEATURES)}))
), scaler AS (
    SELECT feature, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), NULL) AS deviation
    FROM cells WHERE source = 'train' GROUP BY feature
)
SELECT source, sample_id, list(coalesce((x - mean) / deviation, 0) ORDER BY feature) AS features, class_label
FROM cells LEFT JOIN scaler USING (feature) GROUP BY ALL
"""

FEATURE_CORRELATION_MATRIX = f"""
WITH cells AS (FROM train_samples UNPIVOT (x FOR feature IN ({", ".join(_FEATURES)}))),
names AS (SELECT unnest({_FEATURES}) AS feature),
figures AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS complete,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells AS a JOIN cells AS b USING (sample_id) GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(complete, 0) AS pairs, correlation
FROM names AS a JOIN names AS b ON a.feature < b.feature
LEFT JOIN figures ON figures.feature_a = a.feature AND figures.feature_b = b.feature
"""
