-- Product category texts that name no registered category.
SELECT categoria, CAST(count(*) AS BIGINT) AS productos
FROM productos
WHERE categoria IS NOT NULL AND categoria NOT IN (SELECT nombre FROM categorias)
GROUP BY categoria
