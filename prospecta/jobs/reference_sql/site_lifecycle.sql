-- Per site: first and last billed month, distinct months, gaps, completeness.
WITH s AS (
  SELECT CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS site_id,
         replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS p
  FROM site_month_summary
), g AS (
  SELECT site_id, min(p) AS first_period, max(p) AS last_period, count(DISTINCT p) AS n_periods
  FROM s WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT site_id, first_period, last_period, n_periods,
       (CAST(substr(last_period, 1, 4) AS INT) * 12 + CAST(substr(last_period, 6, 2) AS INT))
       - (CAST(substr(first_period, 1, 4) AS INT) * 12 + CAST(substr(first_period, 6, 2) AS INT)) + 1 - n_periods AS missing_between,
       n_periods = 14 AS complete
FROM g
