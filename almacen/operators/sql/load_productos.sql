-- Products accepted by the loader: named, within lengths, with an id held once.
SELECT * FROM productos
WHERE nombre IS NOT NULL AND length(nombre) <= 100 AND coalesce(length(categoria), 0) <= 50
  AND id IN (SELECT id FROM productos GROUP BY id HAVING count(*) = 1)
