-- Each price change of an existing product with the price it replaced.
WITH c AS (SELECT c.producto_id, c.id AS cambio_id, c.fecha_cambio, c.precio AS precio_nuevo, p.precio AS catalogo
           FROM cambios_productos c JOIN productos p ON p.id = c.producto_id
           WHERE c.precio IS NOT NULL),
h AS (SELECT *, row_number() OVER w AS rn, lag(precio_nuevo) OVER w AS prev
      FROM c WINDOW w AS (PARTITION BY producto_id ORDER BY fecha_cambio, cambio_id))
SELECT producto_id, cambio_id, fecha_cambio,
       CASE WHEN rn = 1 THEN catalogo ELSE prev END AS precio_anterior,
       precio_nuevo,
       precio_nuevo - CASE WHEN rn = 1 THEN catalogo ELSE prev END AS variacion
FROM h
