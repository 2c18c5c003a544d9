-- Taxpayers with sales-less sites, with active sites, and active sites, of the consolidated table.
WITH live AS (
  SELECT * FROM taxpayer_registry
  WHERE estado_contribuyente IS NOT NULL AND upper(rtrim(estado_contribuyente)) <> 'SUSPENDIDO'
), sales AS (
  SELECT CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END AS ruc,
         CASE WHEN regexp_matches(trim(codigo_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END AS site,
         CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS site_id
  FROM site_month_summary
), c AS (
  SELECT l.numero_ruc AS taxpayer_id, s.site_id FROM live l
  LEFT JOIN sales s ON s.ruc = l.numero_ruc AND s.site = l.numero_establecimiento
)
SELECT count(DISTINCT taxpayer_id) AS taxpayers,
       count(DISTINCT CASE WHEN site_id IS NULL THEN taxpayer_id END) AS taxpayers_without_sales,
       CASE WHEN count(DISTINCT taxpayer_id) = 0 THEN 0.0 ELSE
         count(DISTINCT CASE WHEN site_id IS NULL THEN taxpayer_id END) / count(DISTINCT taxpayer_id) * 100 END AS pct_without,
       count(DISTINCT CASE WHEN site_id IS NOT NULL THEN taxpayer_id END) AS taxpayers_active,
       count(DISTINCT site_id) AS active_sites
FROM c
