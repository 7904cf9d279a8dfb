SELECT unnest(['dim_country', 'dim_state', 'dim_city', 'dim_territory', 'dim_currency', 'dim_product',
    'dim_date', 'dim_seller', 'dim_order', 'fact_price_gap', 'fact_currency_sales', 'fact_orders']) AS table_name
