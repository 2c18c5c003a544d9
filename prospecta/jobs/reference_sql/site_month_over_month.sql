-- Per site and month: amount, previous billed month and change in percent.
WITH s AS (
  SELECT DISTINCT tabla_origen, ruc, codigo_establecimiento, id_establecimiento, numero_facturas, total_facturas, ticket_promedio
  FROM site_month_summary
), m AS (
  SELECT CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS site_id,
         replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS period,
         sum(CAST(total_facturas AS DOUBLE)) AS amount
  FROM s GROUP BY 1, 2
), w AS (
  SELECT site_id, period, amount,
         lag(period) OVER (PARTITION BY site_id ORDER BY period) AS prev_period,
         lag(amount) OVER (PARTITION BY site_id ORDER BY period) AS prev_amount
  FROM m WHERE site_id IS NOT NULL
)
SELECT *, CASE WHEN amount IS NOT NULL AND prev_amount IS NOT NULL AND prev_amount <> 0
               THEN (amount - prev_amount) / abs(prev_amount) * 100 END AS change_pct
FROM w
