-- Sales equal in every column but the id; each points at its group's smallest id.
SELECT id, original_id FROM (
  SELECT id, min(id) OVER (PARTITION BY producto_id, cantidad, precio_unitario, total,
                                        fecha_venta, cliente_nombre, cliente_email) AS original_id
  FROM (SELECT DISTINCT * FROM ventas))
WHERE id <> original_id
