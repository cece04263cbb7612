-- Rows missing a value the schema declares required.
SELECT 'productos' AS tabla, id AS fila_id, 'nombre' AS columna FROM productos WHERE nombre IS NULL
UNION ALL SELECT 'ventas', id, 'cantidad' FROM (SELECT DISTINCT * FROM ventas) WHERE cantidad IS NULL
UNION ALL SELECT 'clientes', id, 'nombre' FROM clientes WHERE nombre IS NULL
UNION ALL SELECT 'categorias', id, 'nombre' FROM categorias WHERE nombre IS NULL
UNION ALL SELECT 'nodos', id, 'latitud' FROM nodos WHERE latitud IS NULL
UNION ALL SELECT 'nodos', id, 'longitud' FROM nodos WHERE longitud IS NULL
