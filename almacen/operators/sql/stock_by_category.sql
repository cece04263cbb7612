-- Total stock per category, NULL categories left out.
SELECT categoria, CAST(coalesce(sum(stock), 0) AS BIGINT) AS stock
FROM productos WHERE categoria IS NOT NULL
GROUP BY categoria ORDER BY categoria
