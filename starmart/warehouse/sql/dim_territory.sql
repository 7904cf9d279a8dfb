-- The three lists give the Spanish names of territories, sales groups and country codes.
WITH names (english, spanish) AS (
    VALUES ('Northwest', 'Noroeste'), ('Northeast', 'Noreste'), ('Central', 'Centro'),
        ('Southwest', 'Suroeste'), ('Southeast', 'Sureste'), ('Canada', 'Canadá'), ('France', 'Francia'),
        ('Germany', 'Alemania'), ('Australia', 'Australia'), ('United Kingdom', 'Reino Unido')
), sales_groups (english, spanish) AS (
    VALUES ('North America', 'América del Norte'), ('Europe', 'Europa'), ('Pacific', 'Pacífico')
), countries (code, spanish) AS (
    VALUES ('US', 'Estados Unidos'), ('CA', 'Canadá'), ('FR', 'Francia'), ('DE', 'Alemania'),
        ('GB', 'Reino Unido'), ('AU', 'Australia')
)
SELECT territory_id, coalesce(n.spanish, territory_name) AS name, coalesce(g.spanish, group_name) AS group_name,
    coalesce(c.spanish, country_code) AS country, left(country_code, 10) AS region
FROM territory
LEFT JOIN names n ON n.english = rtrim(territory_name, ' ')
LEFT JOIN sales_groups g ON g.english = rtrim(group_name, ' ')
LEFT JOIN countries c ON c.code = rtrim(country_code, ' ')
UNION ALL
SELECT -1, 'Sin territorio asignado', 'No definido', 'No definido', 'No definido'
