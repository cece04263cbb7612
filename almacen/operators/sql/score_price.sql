-- Suggested price of every product from the fixed category and stock rule.
WITH s AS (
  SELECT id,
         CAST(CASE categoria WHEN 'Electrónicos' THEN 200 WHEN 'Gaming' THEN 150 WHEN 'Accesorios' THEN 50 ELSE 100 END AS INTEGER) AS categoria_base,
         CASE WHEN stock IS NULL THEN NULL ELSE greatest(0.5, 1.0 - stock / 100.0) END AS factor_stock
  FROM productos)
SELECT id, categoria_base, factor_stock,
       round_even(categoria_base * (1.0 + factor_stock), 2) AS precio_predicho,
       0.85 AS confianza
FROM s
