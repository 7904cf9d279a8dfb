WITH cells AS (
    SELECT territory_id, year, product_id, sum(total_gap) AS total_gap
    FROM described_gaps LEFT JOIN seller_snowflake USING (seller_id)
    GROUP BY ALL
)
SELECT territory_id, year,
    (row_number() OVER (PARTITION BY territory_id, year ORDER BY total_gap DESC, product_id))::INT AS place,
    product_id, total_gap
FROM cells
WHERE total_gap IS NOT NULL
QUALIFY place <= 10
