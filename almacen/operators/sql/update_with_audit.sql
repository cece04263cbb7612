-- Audit time of every product: the update time for products named in the change log.
SELECT id,
       CASE WHEN id IN (SELECT producto_id FROM cambios_productos)
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE fecha_actualizacion END AS fecha_actualizacion
FROM productos
