-- Scatter points: products with both stock and price.
SELECT id, stock, CAST(precio AS DOUBLE) AS precio
FROM productos WHERE stock IS NOT NULL AND precio IS NOT NULL
