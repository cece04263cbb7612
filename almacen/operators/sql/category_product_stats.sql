-- Price and stock statistics per category text, NULL being one group.
SELECT categoria,
       CAST(count(*) AS BIGINT) AS total_productos,
       CAST(sum(precio) AS DOUBLE) / count(precio) AS precio_promedio,
       min(precio) AS precio_minimo,
       max(precio) AS precio_maximo,
       CAST(sum(stock) AS BIGINT) AS stock_total
FROM productos
GROUP BY categoria
ORDER BY total_productos DESC, categoria NULLS FIRST
