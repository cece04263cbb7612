-- Purchase history per copied customer email.
SELECT cliente_email,
       CAST(count(*) AS BIGINT) AS ventas,
       CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(total) AS DECIMAL(20,2)) AS gasto,
       min(fecha_venta) AS primera,
       max(fecha_venta) AS ultima,
       CAST(count(DISTINCT producto_id) AS BIGINT) AS productos
FROM (SELECT DISTINCT * FROM ventas)
WHERE cliente_email IS NOT NULL
GROUP BY cliente_email
