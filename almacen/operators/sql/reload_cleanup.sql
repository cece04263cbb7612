-- Sales without reloads, those of reloaded products moved to the product that stays.
WITH p AS (SELECT id, min(id) OVER (PARTITION BY nombre, categoria, precio, stock, descripcion, fecha_creacion, fecha_actualizacion) AS queda
           FROM productos),
v AS (SELECT DISTINCT v.* REPLACE (coalesce(queda, producto_id) AS producto_id) FROM ventas v LEFT JOIN p ON p.id = producto_id)
SELECT min(id) AS id, producto_id, cantidad, precio_unitario, total, fecha_venta, cliente_nombre, cliente_email
FROM v GROUP BY ALL
