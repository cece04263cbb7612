-- Normalized sale emails that match no normalized customer email.
SELECT lower(regexp_replace(cliente_email, '^\s+|\s+$', '', 'g')) AS email,
       CAST(count(*) AS BIGINT) AS ventas,
       min(fecha_venta) AS primera,
       max(fecha_venta) AS ultima
FROM (SELECT DISTINCT * FROM ventas)
WHERE cliente_email IS NOT NULL
  AND lower(regexp_replace(cliente_email, '^\s+|\s+$', '', 'g')) NOT IN
      (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM clientes WHERE email IS NOT NULL)
GROUP BY 1
