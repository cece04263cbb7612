-- The catalog with the last non-NULL change of each column applied.
WITH c AS (SELECT * FROM cambios_productos),
lp AS (SELECT producto_id, arg_max(precio, (fecha_cambio, id)) AS precio FROM c WHERE precio IS NOT NULL GROUP BY producto_id),
ls AS (SELECT producto_id, arg_max(stock, (fecha_cambio, id)) AS stock FROM c WHERE stock IS NOT NULL GROUP BY producto_id),
ld AS (SELECT producto_id, arg_max(descripcion, (fecha_cambio, id)) AS descripcion FROM c WHERE descripcion IS NOT NULL GROUP BY producto_id)
SELECT p.id, p.nombre, p.categoria,
       coalesce(lp.precio, p.precio) AS precio,
       coalesce(ls.stock, p.stock) AS stock,
       coalesce(ld.descripcion, p.descripcion) AS descripcion,
       p.fecha_creacion,
       CASE WHEN p.id IN (SELECT producto_id FROM c) THEN TIMESTAMP '2025-01-01 00:00:00' ELSE p.fecha_actualizacion END AS fecha_actualizacion
FROM productos p
LEFT JOIN lp ON lp.producto_id = p.id
LEFT JOIN ls ON ls.producto_id = p.id
LEFT JOIN ld ON ld.producto_id = p.id
