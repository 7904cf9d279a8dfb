-- The price gap fact with its product and its day.
SELECT f.*, p.* EXCLUDE product_id, d.* EXCLUDE date_id
FROM fact_price_gap f LEFT JOIN dim_product p USING (product_id) LEFT JOIN dim_date d USING (date_id)
