-- The measures of each document that need no other document.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, five) AS found
    FROM (
        SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
            || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS five
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE five IS NOT NULL
),
repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM windows WHERE found > 1)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * coalesce(repeated.n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
