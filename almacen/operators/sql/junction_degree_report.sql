-- In- and out-degree of every junction over segments between existing junctions.
WITH s AS (SELECT nodo_origen AS src, nodo_destino AS dst FROM aristas
           WHERE nodo_origen IN (SELECT id FROM nodos) AND nodo_destino IN (SELECT id FROM nodos)),
o AS (SELECT src AS id, count(*) AS salidas FROM s GROUP BY src),
i AS (SELECT dst AS id, count(*) AS entradas FROM s GROUP BY dst)
SELECT n.id AS nodo_id, n.comuna,
       CAST(coalesce(i.entradas, 0) AS BIGINT) AS entradas,
       CAST(coalesce(o.salidas, 0) AS BIGINT) AS salidas,
       coalesce(o.salidas, 0) = 0 AS sin_salida,
       coalesce(i.entradas, 0) = 0 AS sin_entrada
FROM nodos n LEFT JOIN o ON o.id = n.id LEFT JOIN i ON i.id = n.id
