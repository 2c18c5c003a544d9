-- Stability grade of each site's monthly series: 0 zero or null, 1 unstable, 2 stable.
WITH sales AS (
  SELECT CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END AS numero_ruc,
         CASE WHEN regexp_matches(trim(codigo_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END AS codigo_establecimiento,
         CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS id_establecimiento,
         replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS periodo,
         numero_facturas,
         CAST(total_facturas AS DOUBLE) AS total_facturas,
         CAST(ticket_promedio AS DOUBLE) AS ticket_promedio
  FROM site_month_summary
  WHERE replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') BETWEEN '2025/01' AND '2026/02'
), s AS (SELECT * FROM sales WHERE id_establecimiento IS NOT NULL), g AS (
  SELECT id_establecimiento AS site_id, count(*) AS n_rows,
         bool_or(numero_facturas IS NULL OR numero_facturas = 0 OR total_facturas IS NULL OR total_facturas = 0 OR ticket_promedio IS NULL OR ticket_promedio = 0) AS gap,
         list(numero_facturas) AS l1, list(total_facturas) AS l2, list(ticket_promedio) AS l3,
         coalesce(list_sort(list(numero_facturas) FILTER (WHERE numero_facturas IS NOT NULL)), []) AS v1, coalesce(list_sort(list(total_facturas) FILTER (WHERE total_facturas IS NOT NULL)), []) AS v2, coalesce(list_sort(list(ticket_promedio) FILTER (WHERE ticket_promedio IS NOT NULL)), []) AS v3
  FROM s GROUP BY id_establecimiento
), m AS (
  SELECT *, (CASE WHEN len(v1) = 0 THEN NULL WHEN len(v1) = 1 THEN v1[1] ELSE coalesce(
      (list_filter(
        flatten(list_transform(range(len(v1), 1, -1), lambda k: list_transform(range(0, len(v1) - k + 1), lambda st:
          {'m': list_reduce(v1[st + 1:st + k], lambda a, b: a + b) / k, 'lo': v1[st + 1], 'hi': v1[st + k]}))),
        lambda c: c.m <> 0 AND greatest(abs(c.lo - c.m), abs(c.hi - c.m)) <= c.m * 0.2::DOUBLE
      ))[1].m,
      v1[len(v1) // 2 + 1]) END) AS m1, (CASE WHEN len(v2) = 0 THEN NULL WHEN len(v2) = 1 THEN v2[1] ELSE coalesce(
      (list_filter(
        flatten(list_transform(range(len(v2), 1, -1), lambda k: list_transform(range(0, len(v2) - k + 1), lambda st:
          {'m': list_reduce(v2[st + 1:st + k], lambda a, b: a + b) / k, 'lo': v2[st + 1], 'hi': v2[st + k]}))),
        lambda c: c.m <> 0 AND greatest(abs(c.lo - c.m), abs(c.hi - c.m)) <= c.m * 0.2::DOUBLE
      ))[1].m,
      v2[len(v2) // 2 + 1]) END) AS m2, (CASE WHEN len(v3) = 0 THEN NULL WHEN len(v3) = 1 THEN v3[1] ELSE coalesce(
      (list_filter(
        flatten(list_transform(range(len(v3), 1, -1), lambda k: list_transform(range(0, len(v3) - k + 1), lambda st:
          {'m': list_reduce(v3[st + 1:st + k], lambda a, b: a + b) / k, 'lo': v3[st + 1], 'hi': v3[st + k]}))),
        lambda c: c.m <> 0 AND greatest(abs(c.lo - c.m), abs(c.hi - c.m)) <= c.m * 0.2::DOUBLE
      ))[1].m,
      v3[len(v3) // 2 + 1]) END) AS m3 FROM g
), graded AS (
  SELECT *, CASE WHEN n_rows = 0 OR gap THEN 0
    WHEN list_bool_or(list_transform(l1, lambda v: v < m1 * (1.0::DOUBLE - 0.2::DOUBLE) OR v > m1 * (1.0::DOUBLE + 0.2::DOUBLE)))
      OR list_bool_or(list_transform(l2, lambda v: v < m2 * (1.0::DOUBLE - 0.2::DOUBLE) OR v > m2 * (1.0::DOUBLE + 0.2::DOUBLE)))
      OR list_bool_or(list_transform(l3, lambda v: v < m3 * (1.0::DOUBLE - 0.2::DOUBLE) OR v > m3 * (1.0::DOUBLE + 0.2::DOUBLE)))
    THEN 1 ELSE 2 END AS grade
  FROM m
)
SELECT site_id, n_rows, grade FROM graded
