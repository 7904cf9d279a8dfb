SELECT product_id, year, production_type,
    (SELECT max(date_id) FROM fact_price_gap f WHERE f.product_id = c.product_id AND date_id // 10000 < year)
        AS last_date_id
FROM (SELECT *, unnest([2011, 2012, 2013, 2014]) AS year FROM dim_product) c
WHERE NOT EXISTS (SELECT 1 FROM fact_price_gap f WHERE f.product_id = c.product_id AND date_id // 10000 = year)
