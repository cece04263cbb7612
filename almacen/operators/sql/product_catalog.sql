-- Every product, newest first, ties by id.
SELECT id, nombre, categoria, precio, stock, fecha_creacion
FROM productos
ORDER BY fecha_creacion DESC, id
