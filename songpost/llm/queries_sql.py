"""DuckDB reference queries that use plain joins to reproduce the jobs in `queries` with their default options."""

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _shingles_sql(id_col: str, words_expr: str, table: str, width: int) -> str:
    return f"""
    SELECT DISTINCT {id_col}, unnest([array_to_string(w[i:i + {width - 1}], ' ')
                                   FOR i IN range(1, greatest(len(w) - {width - 1}, 1) + 1)]) AS shingle
    FROM (SELECT {id_col}, {words_expr} AS w FROM {table}) WHERE len(w) > 0"""


_WORDS = f"regexp_extract_all({_ascii_lower_sql('text')}, '[^{_WHITESPACE_CHARS}]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
shingles AS MATERIALIZED ({_shingles_sql("doc_id", _WORDS, "documents", 3)}),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION SELECT other, via FROM reached JOIN links ON one = doc_id WHERE via < other)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(via) AS component_id, doc_id = min(via) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""

REPEATED_LINE_REMOVAL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (SELECT *, {_ascii_lower_sql(f"regexp_replace(line, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')")} AS key FROM lines),
judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

# Water-filling: sources reach their cap in order of size / weight, and the final level is the maximum over all prefixes.
MIX_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, coalesce(len({_WORDS}), 0) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT *, (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
              / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 2 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

_NORMALIZED_WORDS = r"regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pN]+')"

# Assumes benchmark items have at least five words.
BENCHMARK_MATCHES = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({_shingles_sql("item_id", _NORMALIZED_WORDS, "benchmark", 5)}))
SELECT doc_id, item_id, count(*) / size AS containment
FROM ({_shingles_sql("doc_id", _NORMALIZED_WORDS, "documents", 5)}) JOIN items USING (shingle)
GROUP BY doc_id, item_id, size HAVING 10 * count(*) >= 8 * size
"""

WORD_OCCURRENCES = f"SELECT doc_id, unnest(regexp_extract_all({_ascii_lower_sql('text')}, '[a-zÀ-ÿ]+')) AS word FROM documents"


def variant_groups_sql(occurrences_sql: str) -> str:
    """Build the spelling variants query, using single-character deletions as join keys to find candidate pairs."""
    return f"""
WITH RECURSIVE
words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({occurrences_sql}) WHERE len(word) >= 5 GROUP BY word HAVING n >= 3),
rests AS MATERIALIZED (
    SELECT DISTINCT *, unnest([left(word, i) || substr(word, i + 2) FOR i IN range(len(word) + 1)]) AS rest FROM words),
near AS (
    SELECT DISTINCT a.word, b.word AS other, b.n AS other_n FROM rests a JOIN rests b USING (rest)
    WHERE a.word = rest AND b.word != rest OR b.word = rest AND a.word != rest OR len(a.word) = len(b.word)
          AND len([i FOR i IN range(1, len(a.word) + 1) IF a.word[i] != b.word[i]]) = 1),
forms AS MATERIALIZED (
    SELECT word, n, count(other) AS n_near, CASE WHEN max(other_n) >= 2 * n THEN max(other_n) END AS form_n,
           CASE WHEN max(other_n) >= 2 * n THEN first(other ORDER BY other_n DESC, other) END AS form
    FROM words LEFT JOIN near USING (word) GROUP BY word, n),
steps AS (
    SELECT word AS origin, word AS root, form AS onward FROM forms
    UNION ALL SELECT origin, word, form FROM steps JOIN forms ON word = onward)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN steps ON origin = word AND onward IS NULL
"""


SPELLING_VARIANTS = variant_groups_sql(WORD_OCCURRENCES)
