-- Row counts of the three published report views.
WITH v AS (SELECT DISTINCT * FROM ventas)
SELECT 'vista_ventas_detalle' AS vista, CAST(count(*) AS BIGINT) AS filas FROM v JOIN productos p ON v.producto_id = p.id
UNION ALL
SELECT 'resumen_por_categoria', CAST(count(DISTINCT coalesce(p.categoria, chr(0))) AS BIGINT) FROM v JOIN productos p ON v.producto_id = p.id
UNION ALL
SELECT 'productos_top_ventas', CAST(count(*) AS BIGINT) FROM productos
