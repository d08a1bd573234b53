"""Brute-force reference implementations of the corpus queries expressible in plain DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

# Lowercase ASCII only; lower() would also change non-ASCII letters.
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_RUNS = "list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])"

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 10
"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS size FROM benchmark
    ), windows AS (
        SELECT item_id, size, unnest({_RUNS}) AS run FROM items WHERE size > 0
    ), places AS (
        SELECT doc_id, unnest(range(len(words) - size + 1)) AS place, unnest({_RUNS}) AS run
        FROM docs, (SELECT DISTINCT size FROM windows)
    ), hits AS (
        SELECT doc_id, len(list_distinct(flatten(list(range(place, place + size))))) AS n,
               list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
        FROM places JOIN windows USING (run) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM payloads
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 3, sign(len(words)))),
            lambda i: list_aggregate(words[i + 1:i + 4], 'string_agg', ' ')
        )) AS shingles
        FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
    ), entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM entries a JOIN entries b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
    )
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""
