WITH cells AS (
    SELECT home_country, name AS currency_name, sum(amount) AS currency_sales,
        (sum(rate) * 10000)::HUGEINT AS rates, count(*) AS lines
    FROM fact_currency_sales LEFT JOIN seller_snowflake USING (seller_id) LEFT JOIN dim_currency USING (currency_id)
    GROUP BY ALL
)
SELECT home_country, currency_name, currency_sales,
    ((sign(rates) * ((2 * abs(rates) + lines) // (2 * lines)))::BIGINT * 0.0001)::VARCHAR AS average_rate,
    coalesce(country.entry_text, home_country, 'Unknown') AS home_country_label,
    coalesce(currency.entry_text, currency_name, 'Unknown') AS currency_name_label
FROM cells
LEFT JOIN code_list country ON country.list_name = 'country_caption' AND country.entry_code = home_country
LEFT JOIN code_list currency ON currency.list_name = 'currency_caption' AND currency.entry_code = currency_name
