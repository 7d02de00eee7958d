"""DuckDB reference queries that compute expected results for testing the Spark corpus jobs."""

RENDERED_MAXIMAL_CONVERSATIONS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
logged AS (
    SELECT conv_id,
        list('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) ORDER BY turn)
            AS pieces
    FROM turns GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, len(pieces)::INT AS n_turns, count(*) AS n_copies,
    array_to_string(pieces, '') AS text
FROM logged own
WHERE NOT EXISTS (
    FROM logged other
    WHERE len(other.pieces) > len(own.pieces) AND other.pieces[:len(own.pieces)] = own.pieces
)
GROUP BY pieces"""


def _shingles(table: str, key: str, words: str) -> str:
    """Build a subquery that selects the distinct 5-word shingles of each row."""
    return f"""(
        SELECT DISTINCT {key},
            concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]) AS shingle
        FROM (
            SELECT {key}, w, unnest(range(1, greatest(len(w) - 3, 2))) AS i
            FROM (SELECT {key}, {words} AS w FROM {table}) WHERE len(w) > 0
        ))"""


_ALPHANUMERIC_WORDS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"
_NORMALIZED_TEXT = f"' ' || array_to_string({_ALPHANUMERIC_WORDS}, ' ') || ' '"

CONTAINED_BENCHMARK_ITEMS = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM {_shingles("benchmark", "item_id", _ALPHANUMERIC_WORDS)}
),
found AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM items JOIN {_shingles("documents", "doc_id", _ALPHANUMERIC_WORDS)} USING (shingle)
    GROUP BY doc_id, item_id, size HAVING share >= 0.75
    UNION
    SELECT doc_id, item_id, 1
    FROM (SELECT item_id, {_NORMALIZED_TEXT} AS part FROM benchmark WHERE len({_ALPHANUMERIC_WORDS}) BETWEEN 1 AND 4)
    JOIN (SELECT doc_id, {_NORMALIZED_TEXT} AS whole FROM documents) ON contains(whole, part)
)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (share > 0), []) AS item_ids
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

_WHITESPACE_SPLIT_WORDS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM {_shingles("documents", "doc_id", _WHITESPACE_SPLIT_WORDS)}
),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY ALL"""
