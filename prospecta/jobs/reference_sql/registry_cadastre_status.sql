-- Presence and normalised status labels of each tax id in the registry and the cadastre.
WITH r AS (
  SELECT numero_ruc, true AS in_registry,
         CASE WHEN count(estado_contribuyente) > 0 THEN array_to_string(list_sort(list(DISTINCT upper(trim(estado_contribuyente))) FILTER (WHERE estado_contribuyente IS NOT NULL)), '|') END AS registry_status
  FROM taxpayer_registry GROUP BY numero_ruc
), c AS (
  SELECT numero_ruc, true AS in_cadastre,
         CASE WHEN count(estado_contribuyente) > 0 THEN array_to_string(list_sort(list(DISTINCT upper(trim(estado_contribuyente))) FILTER (WHERE estado_contribuyente IS NOT NULL)), '|') END AS cadastre_status
  FROM cadastre GROUP BY numero_ruc
)
SELECT coalesce(r.numero_ruc, c.numero_ruc) AS numero_ruc, coalesce(in_registry, false) AS in_registry,
       coalesce(in_cadastre, false) AS in_cadastre, registry_status, cadastre_status,
       CASE WHEN registry_status IS NOT NULL AND cadastre_status IS NOT NULL THEN registry_status = cadastre_status END AS status_agrees
FROM r FULL JOIN c ON r.numero_ruc = c.numero_ruc
