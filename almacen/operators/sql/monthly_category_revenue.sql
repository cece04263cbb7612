-- Sales, units and revenue per calendar month and category.
SELECT CAST(date_trunc('month', v.fecha_venta) AS TIMESTAMP) AS mes, p.categoria,
       CAST(count(*) AS BIGINT) AS ventas,
       CAST(sum(v.cantidad) AS BIGINT) AS unidades,
       CAST(sum(v.total) AS DECIMAL(20,2)) AS ingresos
FROM (SELECT DISTINCT * FROM ventas) v
JOIN productos p ON v.producto_id = p.id
WHERE v.fecha_venta IS NOT NULL
GROUP BY 1, 2
