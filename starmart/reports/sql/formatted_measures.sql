-- Each quotient is rounded in whole numbers of its last displayed digit.
WITH totals AS (
    SELECT f.seller_id, count(real_order) FILTER (status = 'Cancelado') * 10000 AS cancelled,
        nullif(count(real_order), 0) AS orders, (sum(rate) * 10000)::HUGEINT AS rates,
        count(currency_line) AS rate_lines, (sum(total_gap) * 100)::HUGEINT AS gaps, count(gap_line) AS gap_lines
    FROM stacked_facts f JOIN dim_order USING (order_id)
    GROUP BY ALL
), rounded AS (
    SELECT *, (2 * cancelled + orders) // (2 * orders) AS share,
        (2 * abs(rates) + rate_lines) // (2 * rate_lines) AS rate,
        (2 * abs(gaps) + gap_lines) // (2 * gap_lines) AS gap
    FROM totals
)
SELECT seller_id, format('{}.{:02d}%', share // 100, share % 100) AS cancelled_share,
    format('{}{}.{:04d}', if(rates < 0 AND rate > 0, '-', ''), (rate // 10000)::BIGINT, (rate % 10000)::INT)
        AS average_rate,
    format('{}${:,}.{:02d}', if(gaps < 0 AND gap > 0, '-', ''), (gap // 100)::BIGINT, (gap % 100)::INT)
        AS average_total_gap
FROM rounded
