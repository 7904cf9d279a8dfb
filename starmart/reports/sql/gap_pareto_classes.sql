WITH placed AS (
    SELECT *, row_number() OVER by_gap AS place, sum(total_gap) OVER by_gap AS so_far,
        sum(total_gap) OVER () AS whole
    FROM (SELECT product_id, sum(total_gap) AS total_gap FROM fact_price_gap GROUP BY ALL)
    WHERE total_gap > 0
    WINDOW by_gap AS (ORDER BY total_gap DESC, product_id)
)
SELECT product_id, total_gap, place, so_far / whole AS cumulative_share,
    CASE
        WHEN so_far - total_gap < 0.80 * whole THEN 'A'
        WHEN so_far - total_gap < 0.95 * whole THEN 'B'
        ELSE 'C'
    END AS gap_class
FROM placed
