-- Sales whose stored total differs from unit price times quantity.
SELECT v.id AS venta_id, v.total,
       CAST(v.precio_unitario * v.cantidad AS DECIMAL(21,2)) AS subtotal_calculado,
       CAST(v.total - v.precio_unitario * v.cantidad AS DECIMAL(22,2)) AS diferencia
FROM (SELECT DISTINCT * FROM ventas) v
JOIN productos p ON v.producto_id = p.id
WHERE v.total IS NOT NULL AND v.precio_unitario IS NOT NULL AND v.cantidad IS NOT NULL
  AND v.total <> v.precio_unitario * v.cantidad
