-- Rows accepted and rejected by each loader of the store.
WITH pk AS (SELECT * FROM productos
            WHERE nombre IS NOT NULL AND length(nombre) <= 100 AND coalesce(length(categoria), 0) <= 50
              AND id IN (SELECT id FROM productos GROUP BY id HAVING count(*) = 1)),
cv AS (SELECT * FROM categorias WHERE id IS NOT NULL AND nombre IS NOT NULL AND length(nombre) <= 50),
cn AS (SELECT * FROM cv WHERE id = (SELECT min(id) FROM cv c2 WHERE c2.nombre = cv.nombre)),
ck AS (SELECT * FROM cn WHERE nombre = (SELECT min(nombre) FROM cn c3 WHERE c3.id = cn.id)),
kv AS (SELECT * FROM clientes
       WHERE nombre IS NOT NULL AND length(nombre) <= 100
         AND coalesce(length(email), 0) <= 100 AND coalesce(length(telefono), 0) <= 20),
kk AS (SELECT * FROM kv WHERE email IS NULL OR id = (SELECT min(id) FROM kv k2 WHERE k2.email = kv.email)),
v AS (SELECT DISTINCT * FROM ventas),
vk AS (SELECT * FROM v WHERE cantidad IS NOT NULL
         AND coalesce(length(cliente_nombre), 0) <= 100 AND coalesce(length(cliente_email), 0) <= 100
         AND (producto_id IS NULL OR producto_id IN (SELECT id FROM pk))),
nk AS (SELECT * FROM nodos WHERE latitud IS NOT NULL AND longitud IS NOT NULL
         AND id IN (SELECT id FROM nodos GROUP BY id HAVING count(*) = 1)),
ak AS (SELECT * FROM aristas
       WHERE (nodo_origen IS NULL OR nodo_origen IN (SELECT id FROM nk))
         AND (nodo_destino IS NULL OR nodo_destino IN (SELECT id FROM nk)))
SELECT 'categorias' AS tabla, (SELECT count(*) FROM ck)::BIGINT AS aceptadas, ((SELECT count(*) FROM categorias) - (SELECT count(*) FROM ck))::BIGINT AS rechazadas
UNION ALL SELECT 'productos', (SELECT count(*) FROM pk), (SELECT count(*) FROM productos) - (SELECT count(*) FROM pk)
UNION ALL SELECT 'clientes', (SELECT count(*) FROM kk), (SELECT count(*) FROM clientes) - (SELECT count(*) FROM kk)
UNION ALL SELECT 'ventas', (SELECT count(*) FROM vk), (SELECT count(*) FROM v) - (SELECT count(*) FROM vk)
UNION ALL SELECT 'nodos', (SELECT count(*) FROM nk), (SELECT count(*) FROM nodos) - (SELECT count(*) FROM nk)
UNION ALL SELECT 'aristas', (SELECT count(*) FROM ak), (SELECT count(*) FROM aristas) - (SELECT count(*) FROM ak)
