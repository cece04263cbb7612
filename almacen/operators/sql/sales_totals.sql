-- Sale count, revenue and mean ticket over sales with a known product.
SELECT CAST(count(*) AS BIGINT) AS ventas,
       CAST(coalesce(sum(v.total), 0) AS DECIMAL(20,2)) AS ingresos,
       CAST(sum(v.total) AS DOUBLE) / count(v.total) AS ticket_promedio,
       format('{:,.2f}', CAST(coalesce(sum(v.total), 0) AS DOUBLE)) AS ingresos_texto,
       format('{:.2f}', CAST(sum(v.total) AS DOUBLE) / count(v.total)) AS ticket_texto
FROM (SELECT DISTINCT * FROM ventas) v
JOIN productos p ON v.producto_id = p.id
