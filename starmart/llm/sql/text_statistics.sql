WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS one, unnest(words[2:]) AS two,
        unnest(words[3:]) AS three
    FROM texts
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, one, two, three) AS times
    FROM placed
    WHERE three IS NOT NULL
), covered AS (
    SELECT doc_id, count(DISTINCT start + shift) AS repeated
    FROM windows, range(3) AS shifts(shift)
    WHERE times > 1
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
