-- Suspended taxpayers with monthly sales: distinct periods and amount over distinct rows.
WITH sales AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END AS numero_ruc,
    CASE WHEN regexp_matches(trim(codigo_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END AS site,
    CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS site_id,
    replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS periodo,
    numero_facturas, CAST(total_facturas AS DOUBLE) AS total_facturas, CAST(ticket_promedio AS DOUBLE) AS ticket
  FROM site_month_summary
), susp AS (
  SELECT DISTINCT numero_ruc FROM taxpayer_registry
  WHERE upper(rtrim(estado_contribuyente)) = 'SUSPENDIDO'
)
SELECT s.numero_ruc, count(DISTINCT periodo) AS periods, sum(total_facturas) AS total_amount
FROM sales s JOIN susp USING (numero_ruc)
GROUP BY s.numero_ruc
