SELECT seller_id, year, territory_id, sum(order_total) AS order_value,
    rank() OVER (PARTITION BY territory_id, year ORDER BY order_value DESC) AS value_rank,
    order_value / nullif(sum(order_value) OVER (PARTITION BY territory_id, year), 0) AS territory_share
FROM described_orders LEFT JOIN seller_snowflake USING (seller_id)
WHERE seller_id <> -1 AND order_total IS NOT NULL
GROUP BY seller_id, year, territory_id
