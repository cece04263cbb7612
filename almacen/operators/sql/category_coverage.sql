-- Every registered category with the products and stock filed exactly under its name.
SELECT c.id, c.nombre, c.activa,
       CAST(count(p.id) AS BIGINT) AS productos,
       CAST(coalesce(sum(p.stock), 0) AS BIGINT) AS stock_total
FROM categorias c
LEFT JOIN productos p ON p.categoria = c.nombre
GROUP BY c.id, c.nombre, c.activa
