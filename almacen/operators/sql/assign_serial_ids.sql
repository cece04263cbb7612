-- Gap-free new ids for the sales by date (NULL last) then old id, starting after 0.
SELECT id, CAST(row_number() OVER (ORDER BY fecha_venta ASC NULLS LAST, id) AS BIGINT) AS nuevo_id
FROM (SELECT DISTINCT id, fecha_venta FROM ventas)
