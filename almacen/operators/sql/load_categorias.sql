-- Categories accepted by the loader: valid rows, smallest id per name, first name per id.
WITH v AS (SELECT * FROM categorias WHERE id IS NOT NULL AND nombre IS NOT NULL AND length(nombre) <= 50),
n AS (SELECT * FROM v WHERE id = (SELECT min(id) FROM v v2 WHERE v2.nombre = v.nombre))
SELECT * FROM n WHERE nombre = (SELECT min(nombre) FROM n n2 WHERE n2.id = n.id)
