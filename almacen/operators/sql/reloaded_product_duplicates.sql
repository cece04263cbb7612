-- Products equal in every column but the id; each points at its group's smallest id.
SELECT id, original_id FROM (
  SELECT id, min(id) OVER (PARTITION BY nombre, categoria, precio, stock, descripcion,
                                        fecha_creacion, fecha_actualizacion) AS original_id
  FROM productos)
WHERE id <> original_id
