-- Each distinct sale joined to its product, with the recomputed subtotal.
SELECT v.id AS venta_id, v.fecha_venta, v.cliente_nombre, v.cliente_email,
       p.nombre AS producto_nombre, p.categoria, v.cantidad, v.precio_unitario, v.total,
       CAST(v.precio_unitario * v.cantidad AS DECIMAL(21,2)) AS subtotal_calculado
FROM (SELECT DISTINCT * FROM ventas) v
JOIN productos p ON v.producto_id = p.id
