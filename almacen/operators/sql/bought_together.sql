-- The five products most often bought by the same customers, per product.
WITH c AS (SELECT DISTINCT lower(regexp_replace(cliente_email, '^\s+|\s+$', '', 'g')) AS cliente, producto_id
           FROM ventas WHERE producto_id IN (SELECT id FROM productos)),
p AS (SELECT x.producto_id, y.producto_id AS otro_id, count(*) AS clientes
      FROM c x JOIN c y ON x.cliente = y.cliente AND x.producto_id <> y.producto_id
      WHERE x.cliente <> '' GROUP BY ALL)
SELECT producto_id, CAST(row_number() OVER w AS INTEGER) AS rango, otro_id, clientes
FROM p WINDOW w AS (PARTITION BY producto_id ORDER BY clientes DESC, otro_id)
QUALIFY rango <= 5
