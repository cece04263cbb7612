-- The five newest products with the table's row count.
SELECT p.*, (SELECT CAST(count(*) AS BIGINT) FROM productos) AS total_filas
FROM productos p
ORDER BY fecha_creacion DESC, id
LIMIT 5
