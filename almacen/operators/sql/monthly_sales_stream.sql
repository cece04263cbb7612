-- Sales count and revenue per calendar month over the whole sales history.
SELECT CAST(date_trunc('month', fecha_venta) AS TIMESTAMP) AS mes,
       CAST(count(*) AS BIGINT) AS total_ventas,
       CAST(sum(total) AS DECIMAL(20,2)) AS ingresos
FROM (SELECT DISTINCT * FROM ventas)
WHERE fecha_venta IS NOT NULL
GROUP BY 1
