-- List price against the rule's suggested price.
WITH s AS (
  SELECT id, CAST(precio AS DOUBLE) AS precio,
         round_even(CASE categoria WHEN 'Electrónicos' THEN 200 WHEN 'Gaming' THEN 150 WHEN 'Accesorios' THEN 50 ELSE 100 END
                    * (1.0 + greatest(0.5, 1.0 - stock / 100.0)), 2) AS precio_predicho
  FROM productos WHERE precio IS NOT NULL AND stock IS NOT NULL)
SELECT id, precio, precio_predicho, precio - precio_predicho AS diferencia,
       (precio - precio_predicho) / precio_predicho AS relativa
FROM s
