-- Withholding-list taxpayers ranked by total amount.
WITH keys AS (
  SELECT DISTINCT CAST(trim(numero_ruc) AS BIGINT) AS k FROM key_list
  WHERE lista = 'withholding' AND regexp_matches(trim(numero_ruc), '^[0-9]+$')
), sales AS (
  SELECT CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END AS numero_ruc,
         CASE WHEN regexp_matches(trim(codigo_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END AS codigo_establecimiento,
         CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS id_establecimiento,
         replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS periodo,
         numero_facturas,
         CAST(total_facturas AS DOUBLE) AS total_facturas,
         CAST(ticket_promedio AS DOUBLE) AS ticket_promedio
  FROM site_month_summary
  WHERE replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') BETWEEN '2025/01' AND '2026/02'
), t AS (
  SELECT numero_ruc, sum(total_facturas) AS total_amount, sum(numero_facturas) AS invoice_count
  FROM sales WHERE numero_ruc IN (SELECT k FROM keys) GROUP BY numero_ruc
)
SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, numero_ruc ASC NULLS LAST) AS rank FROM t
