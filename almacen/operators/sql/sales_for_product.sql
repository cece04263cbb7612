-- All sales of product 1.
SELECT DISTINCT * FROM ventas WHERE producto_id = 1
