-- Key and unique-column values held by two or more rows.
SELECT 'productos' AS tabla, 'id' AS columna, CAST(id AS VARCHAR) AS valor, CAST(count(*) AS BIGINT) AS filas FROM productos GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'ventas', 'id', CAST(id AS VARCHAR), count(*) FROM ventas GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'clientes', 'id', CAST(id AS VARCHAR), count(*) FROM clientes GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'clientes', 'email', email, count(*) FROM clientes WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'categorias', 'id', CAST(id AS VARCHAR), count(*) FROM categorias GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'categorias', 'nombre', nombre, count(*) FROM categorias WHERE nombre IS NOT NULL GROUP BY nombre HAVING count(*) > 1
UNION ALL SELECT 'nodos', 'id', CAST(id AS VARCHAR), count(*) FROM nodos GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'aristas', 'id', CAST(id AS VARCHAR), count(*) FROM aristas GROUP BY id HAVING count(*) > 1
