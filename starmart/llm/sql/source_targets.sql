-- Sources fill up in the order of their ceiling per weight. The right level is the highest that any prefix leaves.
WITH sized AS (
    SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS source_size
    FROM documents
    GROUP BY source
), weighted AS (
    SELECT *, [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
), levels AS (
    SELECT *,
        (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER filled, 0))::DOUBLE
            / (sum(weight) OVER () - coalesce(sum(weight) OVER filled, 0)) AS level
    FROM weighted
    WINDOW filled AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, source_size, least(weight * max(level) OVER (), 2 * source_size)::DOUBLE AS target
FROM levels
