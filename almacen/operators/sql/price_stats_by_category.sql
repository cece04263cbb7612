-- Rounded count, mean, min and max of non-NULL prices per category.
SELECT categoria,
       CAST(count(precio) AS BIGINT) AS count,
       round_even(avg(CAST(precio AS DOUBLE)) * 100, 0) / 100 AS mean,
       round_even(min(CAST(precio AS DOUBLE)) * 100, 0) / 100 AS min,
       round_even(max(CAST(precio AS DOUBLE)) * 100, 0) / 100 AS max
FROM productos
WHERE categoria IS NOT NULL
GROUP BY categoria
ORDER BY categoria
