-- Monthly summaries with integer keys, a YYYY/MM period and double measures.
SELECT CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END AS numero_ruc,
       CASE WHEN regexp_matches(trim(codigo_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END AS codigo_establecimiento,
       CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS id_establecimiento,
       replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS periodo,
       numero_facturas,
       CAST(total_facturas AS DOUBLE) AS total_facturas,
       CAST(ticket_promedio AS DOUBLE) AS ticket_promedio
FROM site_month_summary
WHERE replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') BETWEEN '2025/01' AND '2026/02'
