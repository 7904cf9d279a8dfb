SELECT attribute_name, member_text, sum(total_gap) AS total_gap, sum(quantity)::BIGINT AS units_sold,
    count(real_order) AS real_orders, sum(order_total) AS order_value
FROM (
    SELECT f.*,
        unnest(['job_title', 'contract_type', 'commission', 'gender', 'status', 'channel']) AS attribute_name,
        unnest([job_title, contract_type, commission::VARCHAR, gender, status, channel]) AS member_text
    FROM stacked_facts f LEFT JOIN seller_snowflake USING (seller_id) JOIN dim_order USING (order_id)
)
GROUP BY ALL
