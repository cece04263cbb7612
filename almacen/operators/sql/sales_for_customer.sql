-- All sales of the most frequent copied customer email.
WITH s AS (SELECT DISTINCT * FROM ventas),
top AS (SELECT cliente_email FROM s WHERE cliente_email IS NOT NULL
        GROUP BY cliente_email ORDER BY count(*) DESC, cliente_email LIMIT 1)
SELECT s.* FROM s JOIN top USING (cliente_email)
