-- Customers kept by the loader: valid rows, first id per non-NULL email, all NULL emails.
WITH v AS (SELECT * FROM clientes
           WHERE nombre IS NOT NULL AND length(nombre) <= 100
             AND coalesce(length(email), 0) <= 100 AND coalesce(length(telefono), 0) <= 20)
SELECT * FROM v
WHERE email IS NULL OR id = (SELECT min(id) FROM v v2 WHERE v2.email = v.email)
