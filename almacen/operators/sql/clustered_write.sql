-- The sales written in the lookup layout, one row per id.
SELECT DISTINCT * FROM ventas
