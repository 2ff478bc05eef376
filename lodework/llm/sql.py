"""DuckDB equivalents for the corpus query columns that can be expressed in plain SQL."""

URL_PARTS_AND_RULES = """
    WITH parts AS (
        SELECT page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules(rule_host, rule_path) AS (
        VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
    )
    SELECT page_id, host, path, (
        SELECT max_by(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ) AS rule
    FROM parts
"""

BASE_QUALITY_MEASUREMENTS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), phrases AS (
        SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    ), repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
        FROM (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps(step)
        GROUP BY doc_id
    ), measured AS (
        SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
        FROM texts LEFT JOIN repeats USING (doc_id)
    )
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measured
"""

EXACT_EMBEDDING_LINKS = """
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM embeddings a JOIN embeddings b ON a.vec_id < b.vec_id
    WHERE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.95
"""
