-- One row per summary row and key column that does not read as a 64-bit integer.
SELECT tabla_origen, ruc, codigo_establecimiento, id_establecimiento, c AS bad_column
FROM (
  SELECT *, unnest([
    CASE WHEN (CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END) IS NULL THEN 'ruc' END,
    CASE WHEN (CASE WHEN regexp_matches(trim(codigo_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END) IS NULL THEN 'codigo_establecimiento' END,
    CASE WHEN (CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END) IS NULL THEN 'id_establecimiento' END
  ]) AS c
  FROM site_month_summary
) WHERE c IS NOT NULL
