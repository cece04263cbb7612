-- Transactions, units and revenue per category over sales with a known product.
SELECT p.categoria,
       CAST(count(*) AS BIGINT) AS num_transacciones,
       CAST(coalesce(sum(v.cantidad), 0) AS BIGINT) AS cantidad,
       round_even(CAST(coalesce(sum(v.total), 0) AS DOUBLE) * 100, 0) / 100 AS total
FROM (SELECT DISTINCT * FROM ventas) v
JOIN productos p ON v.producto_id = p.id
WHERE p.categoria IS NOT NULL
GROUP BY p.categoria ORDER BY p.categoria
