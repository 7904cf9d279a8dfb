SELECT table_name, key_text, count(*) AS row_count
FROM checked_rows
WHERE table_name <> 'fact_currency_sales'
GROUP BY ALL
HAVING count(*) > 1
