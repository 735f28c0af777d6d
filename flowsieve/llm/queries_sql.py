"""DuckDB reference SQL for testing the corpus queries, run on views named after the tables."""

from string import ascii_lowercase, ascii_uppercase

LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_WORDS} AS words, least(len(words), 13) AS n
    FROM benchmark),
windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM items WHERE n > 0),
places AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
    FROM places JOIN windows USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item_id) AS items_hit,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(items_hit, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM digests
"""

# Texts are hex-encoded (two digits per byte) because DuckDB slices strings by character.
REPEATED_SPANS = """
WITH docs AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(digits) // 2 AS n FROM documents),
strings AS (
    SELECT doc_id, start, md5_number(substring(digits, 2 * start + 1, 400)) AS content
    FROM (SELECT *, unnest(range(n - 199)) AS start FROM docs)),
repeats AS (
    SELECT doc_id, start FROM strings QUALIFY count(*) OVER (PARTITION BY content) > 1
    UNION ALL SELECT doc_id, n FROM docs),
gaps AS (
    SELECT doc_id, lag(start + 200, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS low,
           start AS high
    FROM repeats QUALIFY low < high)
SELECT doc_id, n AS n_bytes, (n - coalesce(sum(high - low), 0))::BIGINT AS n_removed,
       count(*) FILTER (high < n) + (n > 0 AND min(low) IS DISTINCT FROM 0)::INT AS n_spans,
       sha256(unhex(coalesce(string_agg(digits[2 * low + 1:2 * high], '' ORDER BY low), '')))
           AS kept_sha256
FROM docs LEFT JOIN gaps USING (doc_id) GROUP BY doc_id, n
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v, sqrt(list_sum([x * x FOR x IN v])) AS norm
    FROM embeddings WHERE list_count(embedding) = len(embedding)),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND isfinite(a.norm * b.norm) AND a.norm * b.norm > 0
        AND list_sum([p[1] * p[2] FOR p IN list_zip(a.v, b.v)]) / (a.norm * b.norm) >= 0.98),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
phrases AS (
    SELECT lang, unnest(
        [array_to_string(words[i:i + k], ' ') FOR i IN range(1, len(words) - k + 1)]) AS phrase
    FROM (SELECT *, unnest(range(5)) AS k FROM pieces)),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM phrases GROUP BY lang, phrase HAVING f >= 100),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM frequent own
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = own.lang AND longer.phrase <> own.phrase AND longer.f >= own.f
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, rest.f AS r, n,
           (1000 * cuts.f::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
        JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
        JOIN frequent rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
