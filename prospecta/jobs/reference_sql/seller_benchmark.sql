-- Average ticket of each selling site against the median of the sites with the same activity.
WITH first_loads AS (
  SELECT * FROM invoices
  QUALIFY row_number() OVER (PARTITION BY ruc_vendedor, numero_comprobante ORDER BY cargado_en) = 1
), sold AS (
  SELECT CASE WHEN regexp_full_match(trim(ruc_vendedor), '[0-9]+') THEN TRY_CAST(trim(ruc_vendedor) AS BIGINT) END AS seller_ruc,
         CASE WHEN regexp_full_match(trim(codigo_establecimiento), '[0-9]+') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END AS site_no,
         count(*) AS invoices, CAST(sum(total) AS DOUBLE) AS amount,
         CASE WHEN count(total) > 0 THEN CAST(sum(total) AS DOUBLE) / count(total) END AS avg_ticket
  FROM first_loads GROUP BY 1, 2
), registered AS (
  SELECT DISTINCT numero_ruc AS seller_ruc, numero_establecimiento AS site_no, upper(trim(actividad_economica)) AS activity
  FROM taxpayer_registry WHERE trim(actividad_economica) <> ''
), sites AS (SELECT * FROM sold JOIN registered USING (seller_ruc, site_no)),
peers AS (SELECT activity, count(*) AS peers, median(avg_ticket) AS peer_ticket FROM sites GROUP BY activity)
SELECT seller_ruc, site_no, activity, invoices, amount, avg_ticket, peers, peer_ticket,
       CASE WHEN peer_ticket <> 0 THEN avg_ticket / peer_ticket END AS ratio
FROM sites JOIN peers USING (activity)
