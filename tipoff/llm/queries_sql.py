"""Brute-force DuckDB versions of the corpus queries expressible in SQL, used as test references."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, len(words) - 11)]) AS said
    FROM texts
),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY said)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
    ) AS words
    FROM documents
),
occurrences AS (
    SELECT lang, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS said
    FROM pieces, range(1, 5) sizes(size)
),
counts AS (SELECT lang, said, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30),
candidates AS (
    SELECT * FROM counts own WHERE len(said) > 1 AND NOT EXISTS (
        FROM counts longer
        WHERE longer.lang = own.lang AND len(longer.said) > len(own.said)
            AND 100 * longer.f >= 80 * own.f
            AND own.said IN [longer.said[n:n + len(own.said) - 1] FOR n IN range(1, 4)]
    )
),
cuts AS (SELECT lang, said, f AS a, unnest(range(1, len(said))) AS k FROM candidates),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.said, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.said = cuts.said[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.said = cuts.said[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.said ORDER BY score, k) = 1
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""
