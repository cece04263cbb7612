-- Sales accepted by the loader: one per id, with a quantity, within lengths, known or NULL product.
WITH p AS (SELECT * FROM productos
           WHERE nombre IS NOT NULL AND length(nombre) <= 100 AND coalesce(length(categoria), 0) <= 50
             AND id IN (SELECT id FROM productos GROUP BY id HAVING count(*) = 1))
SELECT * FROM (SELECT DISTINCT * FROM ventas) v
WHERE cantidad IS NOT NULL
  AND coalesce(length(cliente_nombre), 0) <= 100 AND coalesce(length(cliente_email), 0) <= 100
  AND (producto_id IS NULL OR producto_id IN (SELECT id FROM p))
