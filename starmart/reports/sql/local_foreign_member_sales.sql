SELECT grouping(currency_id) = 1 AS all_currencies, currency_id, sum(amount) AS currency_sales,
    sum(amount) FILTER (currency_id = 'USD') AS local_sales,
    sum(amount) FILTER (currency_id <> 'USD') AS foreign_sales,
    if(currency_id = 'USD', sum(amount), 0) AS local_member_sales,
    if(currency_id = 'USD', 0, sum(amount)) AS foreign_member_sales
FROM fact_currency_sales
GROUP BY ROLLUP (currency_id)
HAVING count(*) > 0
