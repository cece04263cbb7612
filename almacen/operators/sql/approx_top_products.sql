-- The ten best-selling products by units (the approximate report is exact here).
SELECT CAST(row_number() OVER (ORDER BY unidades_aprox DESC NULLS LAST, producto_id) AS INTEGER) AS rango,
       producto_id, unidades_aprox
FROM (SELECT producto_id, CAST(sum(cantidad) AS BIGINT) AS unidades_aprox
      FROM (SELECT DISTINCT * FROM ventas) WHERE producto_id IS NOT NULL GROUP BY producto_id)
ORDER BY unidades_aprox DESC NULLS LAST, producto_id
LIMIT 10
