SELECT seller_id, full_name, job_title, contract_type, commission, gender, s.territory_id,
    t.name AS territory_name, t.group_name AS territory_group, t.country AS territory_country, s.city_id,
    c.name AS home_city, c.state_id, e.name AS home_state, e.country_id, n.name AS home_country
FROM (SELECT DISTINCT ON (seller_id) * FROM dim_seller ORDER BY seller_id, city_id) s
LEFT JOIN dim_territory t ON t.territory_id = s.territory_id
LEFT JOIN (SELECT DISTINCT * FROM dim_city) c ON c.city_id = s.city_id
LEFT JOIN dim_state e ON e.state_id = c.state_id
LEFT JOIN dim_country n ON n.country_id = e.country_id
