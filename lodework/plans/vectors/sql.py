"""DuckDB SQL equivalents of the exact vector queries. Each constant is named after the corresponding query."""

WORD_ANALOGIES = """
WITH lengths AS (
    SELECT word, embedding::DOUBLE[] AS numbers, sqrt(list_dot_product(numbers, numbers)) AS size FROM word_vectors
), known AS (SELECT word, [x / size FOR x IN numbers] AS unit FROM lengths WHERE size > 0),
terms AS (
    SELECT question_id, unnest(positive_words) AS word, 1 AS sign FROM analogy_questions
    UNION ALL SELECT question_id, unnest(negative_words), -1 FROM analogy_questions
), unknowns AS (SELECT question_id, min(word) AS word FROM terms ANTI JOIN known USING (word) GROUP BY 1),
parts AS (
    SELECT question_id, generate_subscripts(unit, 1) AS axis, sign * unnest(unit) AS x
    FROM terms JOIN known USING (word) ANTI JOIN unknowns USING (question_id)
), directions AS (
    SELECT question_id, list(x ORDER BY axis) AS direction
    FROM (SELECT question_id, axis, sum(x) AS x FROM parts GROUP BY ALL) GROUP BY 1 HAVING sqrt(sum(x * x)) >= 1e-9
), scored AS (
    SELECT question_id, word, list_cosine_similarity(direction, unit) AS cosine
    FROM directions JOIN analogy_questions USING (question_id)
    JOIN known ON NOT list_contains(positive_words || negative_words, word)
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY round(cosine, 12) DESC, word)::INT AS place,
       'ok' AS status, word, cosine
FROM scored QUALIFY place <= 5
UNION ALL SELECT question_id, 0, 'unknown_word', word, NULL FROM unknowns
UNION ALL SELECT question_id, 0, 'no_direction', NULL, NULL
FROM analogy_questions ANTI JOIN unknowns USING (question_id) ANTI JOIN directions USING (question_id)
"""

EXPORTED_MODEL_QUESTIONS = f"""
SELECT *, (SELECT count(*) FROM word_vectors) AS model_words, 64 AS width FROM ({WORD_ANALOGIES})
"""

VECTOR_TEXT_EXPORT = """
SELECT 0::BIGINT AS line_no, count(*)::VARCHAR AS first_field, [64]::FLOAT[] AS numbers FROM word_vectors
UNION ALL SELECT row_number() OVER (ORDER BY word_count DESC, word), word, embedding FROM word_vectors
"""
