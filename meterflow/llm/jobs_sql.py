"""Brute-force DuckDB reference queries for the jobs' expected output, intended for tests on small tables."""

from meterflow.llm.documents import WHITE_SPACE, WORD
from meterflow.llm.jobs import SITES, BLOCKED_HOST_GLOBS
from meterflow.llm.search import TERM


def _ascii_lower(sql_expr: str) -> str:
    return f"translate({sql_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_TEXT = "coalesce(text, '')"

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(verdict, site, prefix) AS (VALUES {", ".join(map(str, SITES))})
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(verdict, (SELECT if(bool_or(('.' || host) GLOB pattern), 'block', 'allow')
                          FROM unnest({BLOCKED_HOST_GLOBS}) unwanted(pattern))) AS verdict
FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, first(doc_id) OVER (equal ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER equal AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, length({_TEXT}) AS code_points,
           sha256(regexp_replace({_TEXT}, '{WHITE_SPACE}', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW equal AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower(_TEXT)}, '{WORD}') AS words FROM documents)
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT ours, theirs
    FROM (
        SELECT a.doc_id AS ours, b.doc_id AS theirs, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = ours JOIN sizes b ON b.doc_id = theirs
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, theirs FROM reachable JOIN links ON other = ours
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

REPEATED_PASSAGES = f"""
WITH words AS MATERIALIZED (
    SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({_TEXT}, '{WORD}') AS listed FROM documents)
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

SHARED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(listed) AS line, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS listed FROM documents)
), keyed AS (
    SELECT *, {_ascii_lower(f"regexp_replace(line, '^{WHITE_SPACE}|{WHITE_SPACE}$', '', 'g')")} AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER equal >= 3 AND doc_id < max(doc_id) OVER equal AS goes
    FROM keyed WINDOW equal AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

_TERMS = f"unnest(regexp_extract_all({_ascii_lower(_TEXT)}, '{TERM}')) AS term"

BENCHMARK_MATCHES = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf)::BIGINT AS total_length FROM postings
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * length * size) // total_length))) AS impact
    FROM postings, corpus
), scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} FROM benchmark) JOIN impacts USING (term) GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 50
"""
