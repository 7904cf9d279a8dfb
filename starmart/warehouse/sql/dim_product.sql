-- The list gives the Spanish names of colours.
WITH colors (english, spanish) AS (
    VALUES ('Black', 'Negro'), ('Blue', 'Azul'), ('Grey', 'Gris'), ('Red', 'Rojo'), ('White', 'Blanco'),
        ('Yellow', 'Amarillo'), ('Silver', 'Plateado'), ('Silver/Black', 'Plateado/Negro'),
        ('Multi', 'Multicolor')
)
SELECT product_id, product_name AS name, product_number AS number,
    if(make_flag, 'Fabricado', 'Comprado') AS production_type,
    coalesce(spanish, 'Sin color definido') AS color,
    if(trim(product_size, ' ') <> '', product_size, 'Producto sin variación de tamaño') AS size
FROM product LEFT JOIN colors ON english = rtrim(color, ' ')
