-- Each document's words, those covered by a run of 35 that starts in two places, and a digest of the others.
WITH texts AS (
    SELECT row_number() OVER () AS text_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT text_id, start, array_to_string(words[start:start + 34], ' ') AS run
    FROM (SELECT text_id, words, unnest(range(1, len(words) - 33)) AS start FROM texts)
),
covered AS (
    SELECT DISTINCT text_id, unnest(range(start, start + 35)) AS place
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY run) > 1)
),
kept AS (
    SELECT text_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS spaced
    FROM (SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN covered USING (text_id, place)
    GROUP BY text_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(spaced, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (text_id)
