-- Sites per confidence level, and those without a revenue estimate before imputation (level 0).
WITH consolidated AS (
  WITH live AS (
    SELECT * FROM taxpayer_registry
    WHERE estado_contribuyente IS NOT NULL AND upper(rtrim(estado_contribuyente)) <> 'SUSPENDIDO'
  ), sales AS (
    SELECT CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END AS ruc,
           CASE WHEN regexp_matches(trim(codigo_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END AS site,
           CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS site_id,
           replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS period,
           numero_facturas AS invoice_count, CAST(total_facturas AS DOUBLE) AS amount,
           CAST(ticket_promedio AS DOUBLE) AS avg_ticket
    FROM site_month_summary
  ), bal AS (
    SELECT ruc, nombre, descripcion_rama, valor FROM balance_accounts WHERE cuenta = 'CUENTA_401'
  ), keys AS (
    SELECT DISTINCT CAST(trim(numero_ruc) AS BIGINT) AS k FROM key_list
    WHERE lista = 'prospecting' AND regexp_matches(trim(numero_ruc), '^[0-9]+$')
  ), reps AS (
    SELECT DISTINCT r.numero_ruc, a.cedula_afiliado AS rep
    FROM taxpayer_registry r
    JOIN payroll_affiliates a ON a.cedula_afiliado = r.identificacion_representante_legal
    WHERE r.numero_ruc IN (SELECT k FROM keys)
      AND r.numero_ruc IN (SELECT ruc_empleador FROM payroll_affiliates)
  ), rep1 AS (
    SELECT numero_ruc, min(rep) AS rep FROM reps GROUP BY numero_ruc
  ), j AS (
    SELECT l.numero_ruc AS taxpayer_id, l.numero_establecimiento AS site_no, l.razon_social AS legal_name,
           l.nombre_fantasia_comercial AS site_name, l.clase_contribuyente AS regime,
           l.tipo_contribuyente AS kind, l.actividad_economica AS activity,
           s.site_id, s.period, s.invoice_count, s.amount, s.avg_ticket,
           b.nombre AS filer_name, b.descripcion_rama AS sector, b.valor AS balance,
           CAST(CASE WHEN regexp_matches(trim(r.rep), '^[0-9]+$') THEN TRY_CAST(trim(r.rep) AS BIGINT) END AS VARCHAR) AS t
    FROM live l
    LEFT JOIN sales s ON s.ruc = l.numero_ruc AND s.site = l.numero_establecimiento
    LEFT JOIN bal b ON b.ruc = l.numero_ruc
    LEFT JOIN rep1 r ON r.numero_ruc = l.numero_ruc
  )
  SELECT taxpayer_id, site_no, legal_name, site_name, regime, kind, activity, site_id, period,
         invoice_count, amount, avg_ticket, filer_name, sector, balance,
         CASE WHEN kind = 'PERSONA NATURAL' AND t IS NULL
              THEN substr(lpad(CAST(taxpayer_id AS VARCHAR), 13, '0'), 1, 10)
              WHEN length(t) < 10 THEN lpad(t, 10, '0') ELSE t END AS rep_id
  FROM j
), s AS (SELECT * FROM consolidated WHERE site_id IS NOT NULL AND period IS NOT NULL), g AS (
  SELECT site_id AS site_id, count(*) AS n_rows,
         bool_or(invoice_count IS NULL OR invoice_count = 0 OR amount IS NULL OR amount = 0 OR avg_ticket IS NULL OR avg_ticket = 0) AS gap,
         list(invoice_count) AS l1, list(amount) AS l2, list(avg_ticket) AS l3,
         coalesce(list_sort(list(invoice_count) FILTER (WHERE invoice_count IS NOT NULL)), []) AS v1, coalesce(list_sort(list(amount) FILTER (WHERE amount IS NOT NULL)), []) AS v2, coalesce(list_sort(list(avg_ticket) FILTER (WHERE avg_ticket IS NOT NULL)), []) AS v3
  FROM s GROUP BY site_id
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
), lv AS (
  SELECT CASE WHEN grade = 0 THEN 0 WHEN n_rows < 14 THEN 1 WHEN grade = 1 THEN 2 ELSE 3 END AS level FROM graded
)
SELECT level, count(*) AS sites, count(*) FILTER (WHERE level = 0) AS needs_imputation FROM lv GROUP BY level
