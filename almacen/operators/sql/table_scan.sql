-- The whole product table as stored.
SELECT * FROM productos
