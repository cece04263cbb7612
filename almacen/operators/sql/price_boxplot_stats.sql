-- Quartiles, whiskers and outlier count of the prices of each category.
WITH x AS (SELECT categoria, CAST(precio AS DOUBLE) AS precio
           FROM productos WHERE categoria IS NOT NULL AND precio IS NOT NULL),
q AS (SELECT categoria, CAST(count(*) AS BIGINT) AS n,
             quantile_cont(precio, 0.25) AS q1,
             quantile_cont(precio, 0.5) AS mediana,
             quantile_cont(precio, 0.75) AS q3
      FROM x GROUP BY categoria),
w AS (SELECT q.categoria, q.n, q.q1, q.mediana, q.q3,
             least(min(x.precio) FILTER (WHERE x.precio >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS bigote_inferior,
             greatest(max(x.precio) FILTER (WHERE x.precio <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS bigote_superior
      FROM q JOIN x USING (categoria)
      GROUP BY q.categoria, q.n, q.q1, q.mediana, q.q3)
SELECT w.*, CAST(count(*) FILTER (WHERE x.precio < w.bigote_inferior OR x.precio > w.bigote_superior) AS BIGINT) AS atipicos
FROM w JOIN x USING (categoria)
GROUP BY ALL
