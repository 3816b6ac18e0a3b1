"""DuckDB reference queries for the corpus plans that have a single exact result.

The queries enumerate every n-gram and every overlapping pair, so they only suit small tables.
"""

from daybook.llm.columns import WORD_PATTERN


def _tokenized_docs_sql(text_expr: str = "text") -> str:
    return f"""(
        SELECT doc_id, coalesce(text, '') AS content,
               coalesce(regexp_extract_all({text_expr}, '{WORD_PATTERN}'), []) AS words
        FROM documents)"""


def _tokens_sql(ngram_size: int, text_expr: str = "text") -> str:
    """Select one row per word, with the ``phrase`` of up to ``ngram_size`` words starting there."""
    return f"""(
        SELECT *, string_agg(word, ' ') OVER onward AS phrase,
               count(*) OVER onward = {ngram_size} AS is_whole
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM {_tokenized_docs_sql(text_expr)})
        WINDOW onward AS (
            PARTITION BY doc_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING))"""


def _window_coverage_sql(ngram_size: int, predicate: str) -> str:
    """Select one row per word, flagging those covered by a full n-gram matching ``predicate``."""
    return f"""(
        SELECT *, bool_or(is_whole AND is_marked) OVER (
            PARTITION BY doc_id ORDER BY place ROWS {ngram_size - 1} PRECEDING) AS is_covered
        FROM (SELECT *, {predicate} AS is_marked FROM {_tokens_sql(ngram_size)}))"""


DEDUPLICATED_PASSAGES = f"""
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_covered) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_covered), ''))
               AS kept_sha256
    FROM documents
    LEFT JOIN {_window_coverage_sql(13, "min(doc_id) OVER (PARTITION BY phrase) < doc_id")} USING (doc_id)
    GROUP BY doc_id"""

QUALITY_VERDICTS = rf"""
    WITH repeats AS (
        SELECT doc_id, count(*) FILTER (is_covered) AS n_covered
        FROM {_window_coverage_sql(3, "count(*) OVER (PARTITION BY doc_id, phrase) > 1")} GROUP BY doc_id),
    lined AS (
        SELECT *, [line FOR line IN split(content, chr(10))
                   IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
        FROM {_tokenized_docs_sql()})
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           NOT base_failed AND 4 * n_symbols <= n_words
               AND word_chars BETWEEN 3 * n_words AND 12 * n_words
               AND 100 * n_dup_lines <= 60 * len(lines)
               AND 2 * len(regexp_extract_all(content, '\p{{Lu}}')) <= word_chars
               AND 2 * len(regexp_extract_all(content, '[\pL\pM]')) >= word_chars AS kept
    FROM lined LEFT JOIN repeats USING (doc_id)"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, phrase FROM {_tokens_sql(5, _LOWERCASE_TEXT_SQL)}
              WHERE is_whole OR place = 1)),
    links AS MATERIALIZED (
        SELECT one.doc_id AS near, other.doc_id AS far
        FROM shingles one JOIN shingles other USING (phrase)
        GROUP BY near, far, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
    reached (doc_id, near) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, far FROM reached JOIN links USING (near))
    SELECT doc_id,
           (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
           min(near) AS component_id, count(*) AS component_size
    FROM reached GROUP BY doc_id"""
