-- Counts of all non-NULL prices in 15 equal-width bins from the lowest to the highest price.
WITH x AS (SELECT CAST(precio AS DOUBLE) AS x FROM productos WHERE precio IS NOT NULL),
r AS (SELECT CASE WHEN min(x) IS NULL THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN max(x) IS NULL THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM x),
b AS (SELECT CAST(i AS INTEGER) AS bin,
             (i - 1) * ((hi - lo) / 15.0) + lo AS desde,
             CASE WHEN i = 15 THEN hi ELSE i * ((hi - lo) / 15.0) + lo END AS hasta
      FROM r, range(1, 16) t(i))
SELECT b.bin, b.desde, b.hasta,
       CAST(count(x.x) AS BIGINT) AS frecuencia
FROM b LEFT JOIN x ON x.x >= b.desde AND (x.x < b.hasta OR (b.bin = 15 AND x.x <= b.hasta))
GROUP BY b.bin, b.desde, b.hasta
ORDER BY b.bin
