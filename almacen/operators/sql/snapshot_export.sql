-- Row counts of the backed-up store tables.
SELECT 'categorias' AS tabla, CAST(count(*) AS BIGINT) AS filas FROM categorias
UNION ALL SELECT 'productos', count(*) FROM productos
UNION ALL SELECT 'clientes', count(*) FROM clientes
UNION ALL SELECT 'ventas', count(*) FROM ventas
UNION ALL SELECT 'nodos', count(*) FROM nodos
UNION ALL SELECT 'aristas', count(*) FROM aristas
