-- Sales count and revenue per month since 2023-12-31 00:00 (as of 2024-12-31).
SELECT CAST(date_trunc('month', fecha_venta) AS TIMESTAMP) AS mes,
       CAST(count(*) AS BIGINT) AS total_ventas,
       CAST(sum(total) AS DECIMAL(20,2)) AS ingresos
FROM (SELECT DISTINCT * FROM ventas)
WHERE fecha_venta >= CAST(DATE '2024-12-31' - INTERVAL 12 MONTH AS TIMESTAMP)
GROUP BY 1
ORDER BY 1
