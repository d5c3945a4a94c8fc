"""DuckDB reference queries for testing the parts of the corpus queries that SQL can express."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

# DuckDB has no built-in CRC-32, so a crc32(text) UDF must be registered on the connection.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
        unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM (
        SELECT doc_id, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS lowered
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    fsum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

SECRET_COUNTS = """
SELECT doc_id,
    len([x FOR x IN regexp_extract_all(
        whole,
        '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
    ) IF length(x) >= 6]) AS n_assign,
    len([x FOR x IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF length(x) >= 20]) AS n_access,
    len([x FOR x IN regexp_extract_all(whole, '[0-9a-f]+') IF length(x) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""

_LOWERCASE_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(written) AS line, generate_subscripts(written, 1) AS line_no,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS written,
            string_split({_LOWERCASE_TEXT}, chr(10)) AS lowered
        FROM documents
    )
), common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(keeper, doc_id) = doc_id), ''
    )) AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), found AS (
    SELECT doc_id, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT + 2 AS weight FROM found
    GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10
), shares AS (
    SELECT lang, source, term, seen,
        1 + 1000000000 * (ifnull(seen, 0) + 2) // sum(ifnull(seen, 0) + 2) OVER own AS p,
        1 + 1000000000 * weight // sum(weight) OVER own AS q
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*)::HUGEINT AS seen FROM found GROUP BY ALL)
        USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, 0 AS value
    FROM sources AS a JOIN sources AS b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT a.lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // (a.p + b.p)
    FROM shares AS a JOIN shares AS b USING (lang, term) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE seen > 0 AND p > q
)
SELECT lang, source, part, item, sum(value)::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(value) DESC, item)::INT AS rank
FROM parts GROUP BY lang, source, part, item QUALIFY part = 'pair' OR rank <= 10
"""
