-- Segments accepted by the loader: endpoints NULL or accepted junctions.
WITH n AS (SELECT id FROM nodos WHERE latitud IS NOT NULL AND longitud IS NOT NULL
           AND id IN (SELECT id FROM nodos GROUP BY id HAVING count(*) = 1))
SELECT * FROM aristas
WHERE (nodo_origen IS NULL OR nodo_origen IN (SELECT id FROM n))
  AND (nodo_destino IS NULL OR nodo_destino IN (SELECT id FROM n))
