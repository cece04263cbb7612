-- All products filed under the exact category text 'Gaming'.
SELECT * FROM productos WHERE categoria = 'Gaming'
