-- All sales dated in March 2024.
SELECT DISTINCT * FROM ventas
WHERE fecha_venta >= TIMESTAMP '2024-03-01' AND fecha_venta < TIMESTAMP '2024-04-01'
