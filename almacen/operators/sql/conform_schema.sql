-- Values longer than the declared maximum lengths of the store and road tables.
WITH v AS (SELECT DISTINCT * FROM ventas),
x AS (
  SELECT 'productos' AS tabla, id AS fila_id, 'nombre' AS columna, length(nombre) AS l, 100 AS m FROM productos
  UNION ALL SELECT 'productos', id, 'categoria', length(categoria), 50 FROM productos
  UNION ALL SELECT 'ventas', id, 'cliente_nombre', length(cliente_nombre), 100 FROM v
  UNION ALL SELECT 'ventas', id, 'cliente_email', length(cliente_email), 100 FROM v
  UNION ALL SELECT 'clientes', id, 'nombre', length(nombre), 100 FROM clientes
  UNION ALL SELECT 'clientes', id, 'email', length(email), 100 FROM clientes
  UNION ALL SELECT 'clientes', id, 'telefono', length(telefono), 20 FROM clientes
  UNION ALL SELECT 'categorias', id, 'nombre', length(nombre), 50 FROM categorias
  UNION ALL SELECT 'nodos', id, 'tipo', length(tipo), 50 FROM nodos
  UNION ALL SELECT 'nodos', id, 'nombre', length(nombre), 200 FROM nodos
  UNION ALL SELECT 'nodos', id, 'comuna', length(comuna), 100 FROM nodos
  UNION ALL SELECT 'aristas', id, 'nombre_calle', length(nombre_calle), 200 FROM aristas
  UNION ALL SELECT 'aristas', id, 'tipo_via', length(tipo_via), 50 FROM aristas)
SELECT tabla, fila_id, columna, CAST(l AS INTEGER) AS longitud FROM x WHERE l > m
