-- Non-NULL references to rows that do not exist.
SELECT 'ventas' AS tabla, id AS fila_id, 'producto_id' AS columna, producto_id AS valor
FROM (SELECT DISTINCT * FROM ventas)
WHERE producto_id IS NOT NULL AND producto_id NOT IN (SELECT id FROM productos)
UNION ALL
SELECT 'aristas', id, 'nodo_origen', nodo_origen FROM aristas
WHERE nodo_origen IS NOT NULL AND nodo_origen NOT IN (SELECT id FROM nodos)
UNION ALL
SELECT 'aristas', id, 'nodo_destino', nodo_destino FROM aristas
WHERE nodo_destino IS NOT NULL AND nodo_destino NOT IN (SELECT id FROM nodos)
