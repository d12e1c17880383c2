"""Brute-force DuckDB implementations of the corpus jobs that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_SPLIT = (
    f"split AS (SELECT doc_id, {_WORDS.format(text='text')} AS words FROM documents)"
)
_PLACED = "placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, d.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM usable q JOIN usable d ON q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

REPEATED_PASSAGES = f"""
WITH {_SPLIT}, {_PLACED},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place, 1 AS opens FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word, count(opens) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS goes
    FROM placed LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents), {_PLACED},
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, n AS n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BACKOFF_SCORES = f"""
WITH {_SPLIT}, {_PLACED},
grams AS (
    SELECT doc_id, place, word AS g1, lag(word) OVER own || ' ' || word AS g2,
        lag(word, 2) OVER own || ' ' || lag(word) OVER own || ' ' || word AS g3
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(g1) OVER (PARTITION BY g1) - count(g1) OVER (PARTITION BY g1, doc_id) AS c1,
        count(g2) OVER (PARTITION BY g2) - count(g2) OVER (PARTITION BY g2, doc_id) AS c2,
        count(g3) OVER (PARTITION BY g3) - count(g3) OVER (PARTITION BY g3, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, c1 = 0 AS is_unknown, least(place + 1, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER own WHEN c2 > 0 THEN c2 / lag(c1) OVER own
            ELSE greatest(c1, 1) / greatest(c0, 1) END AS ratio
    FROM counted WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (is_unknown) AS n_unknown, coalesce(sum(log10(ratio * 0.4 ** backoffs)), 0) AS log10_score,
    10 ** -avg(log10(ratio * 0.4 ** backoffs)) AS perplexity
FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
