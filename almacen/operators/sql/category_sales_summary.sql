-- Sales, units, revenue, mean ticket and distinct customers per category.
SELECT p.categoria,
       CAST(count(*) AS BIGINT) AS total_ventas,
       CAST(sum(v.cantidad) AS BIGINT) AS unidades_vendidas,
       CAST(sum(v.total) AS DECIMAL(20,2)) AS ingresos_totales,
       CAST(sum(v.total) AS DOUBLE) / count(v.total) AS ticket_promedio,
       CAST(count(DISTINCT v.cliente_email) AS BIGINT) AS clientes_unicos
FROM (SELECT DISTINCT * FROM ventas) v
JOIN productos p ON v.producto_id = p.id
GROUP BY p.categoria
ORDER BY ingresos_totales DESC NULLS FIRST, p.categoria NULLS FIRST
