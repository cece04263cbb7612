-- Products filed under 'Accesorios' priced at most 50.00.
SELECT id, nombre, precio FROM productos WHERE categoria = 'Accesorios' AND precio <= 50.00
