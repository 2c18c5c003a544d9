-- Tax id and representative id of the contactable taxpayers.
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
), attrs AS (
  SELECT site_id,
         arg_min(struct_pack(taxpayer_id, site_no, legal_name, site_name, regime, kind, activity, rep_id, balance),
                 struct_pack(p := period, f := balance IS NOT NULL, b := coalesce(balance, 0))) AS a,
         count(period) AS n_periods, coalesce(sum(invoice_count), 0) AS invoice_count, avg(avg_ticket) AS avg_ticket,
         list(amount ORDER BY period) AS amounts
  FROM consolidated WHERE site_id IS NOT NULL GROUP BY site_id
), conf AS (
  SELECT t.site_id, a.taxpayer_id, a.site_no, a.legal_name, a.site_name, a.regime, a.kind, a.activity, a.rep_id,
         a.balance, t.n_periods, t.invoice_count, t.avg_ticket,
         CASE WHEN g.grade = 0 THEN 0 WHEN t.n_periods < 14 THEN 1 WHEN g.grade = 1 THEN 2 ELSE 3 END AS level,
         g.m2, t.amounts
  FROM attrs t JOIN graded g USING (site_id)
), est AS (
  SELECT * EXCLUDE (m2, amounts),
    CASE WHEN level = 0 THEN NULL
         WHEN level = 3 THEN list_reduce(list_prepend(0.0::DOUBLE, amounts), lambda x, y: x + y)
         WHEN m2 IS NOT NULL AND m2 > 0 THEN list_reduce(list_prepend(0.0::DOUBLE,
              list_transform(amounts, lambda v: CASE WHEN v < m2 * (1.0::DOUBLE - 0.2::DOUBLE) THEN m2 ELSE v END)), lambda x, y: x + y)
         ELSE list_reduce(list_prepend(0.0::DOUBLE, amounts), lambda x, y: x + y) END AS revenue
  FROM conf
), donors AS (
  SELECT * FROM est WHERE n_periods = 14 AND level > 0
), gm AS (
  SELECT activity, median(revenue / 14.0::DOUBLE) AS g FROM donors WHERE activity IS NOT NULL GROUP BY activity
), om AS (
  SELECT median(revenue) / 14.0::DOUBLE AS f FROM donors
), processed AS (
  SELECT e.* EXCLUDE (revenue), coalesce(e.revenue, coalesce(gm.g, om.f) * 14.0::DOUBLE) AS revenue
  FROM est e LEFT JOIN gm ON gm.activity = e.activity CROSS JOIN om
), sites AS (SELECT site_id, taxpayer_id, site_no, site_name FROM est),
words AS (
  SELECT taxpayer_id, site_no, site_id, unnest(w) AS token, generate_subscripts(w, 1) AS pos
  FROM (SELECT *, string_split_regex(coalesce(site_name, ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS w FROM sites)
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY taxpayer_id ORDER BY site_no, site_id, pos) AS n
  FROM words
  WHERE regexp_full_match(token, '[A-ZÁÉÍÓÚÑ]{2,}') AND token NOT IN ('DE', 'LA', 'EL', 'LOS', 'LAS', 'DEL', 'EN', 'Y', 'A', 'SAN', 'SANTA', 'MI', 'SA', 'S.A.', 'CIA', 'CIA.', 'LTDA', 'LTDA.', 'C.A.', 'II', 'III', 'AV', 'AV.', 'CALLE', 'VIA', 'KM', 'NO', 'NRO', 'S/N')
), counts AS (
  SELECT taxpayer_id, token, count(*) AS occurrences, min(n) AS first_pos FROM kept GROUP BY taxpayer_id, token
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY taxpayer_id ORDER BY occurrences DESC, first_pos) AS r FROM counts
), names AS (
  SELECT taxpayer_id, string_agg(token, ' ' ORDER BY r) AS trade_name FROM ranked WHERE r <= 3 GROUP BY taxpayer_id
), trade AS (
  SELECT s.taxpayer_id, coalesce(n.trade_name, '') AS trade_name
  FROM (SELECT DISTINCT taxpayer_id FROM sites) s LEFT JOIN names n USING (taxpayer_id)
), tp AS (
  SELECT taxpayer_id,
         arg_min(struct_pack(legal_name, regime, kind, activity, rep_id, balance), struct_pack(n := site_no, i := site_id)) AS a,
         CAST(floor(avg(level)) AS TINYINT) AS level, sum(invoice_count) AS invoice_count, sum(revenue) AS revenue,
         avg(avg_ticket) AS avg_ticket
  FROM processed GROUP BY taxpayer_id
), taxpayers AS (
  SELECT tp.taxpayer_id, a.legal_name, a.regime, a.kind, a.activity, a.rep_id, a.balance, tp.level,
         tp.invoice_count, tp.revenue, tp.avg_ticket, tr.trade_name,
         l.tipo_actividad AS category, l.descripcion_corta AS short_desc
  FROM tp LEFT JOIN trade tr USING (taxpayer_id)
  LEFT JOIN activity_lookup l ON l.actividad_economica = tp.a.activity
), seg_rows AS (
  SELECT * FROM taxpayers
  WHERE (kind = 'PERSONA NATURAL' AND regime = 'RIMPE')
     OR (kind = 'SOCIEDAD' AND (revenue BETWEEN 500000 AND 990000 OR revenue BETWEEN 1000000 AND 5000000))
), segmented AS (
  SELECT taxpayer_id,
         arg_min(struct_pack(legal_name, regime, kind, activity, rep_id, balance, level, invoice_count, revenue,
                             avg_ticket, trade_name, category, short_desc),
                 struct_pack(a := category IS NOT NULL, b := coalesce(category, ''), c := short_desc IS NOT NULL,
                             d := coalesce(short_desc, ''))) AS r
  FROM seg_rows GROUP BY taxpayer_id
), seg AS (
  SELECT taxpayer_id, r.legal_name, r.regime, r.kind, r.activity, r.rep_id, r.balance, r.level, r.invoice_count,
         r.revenue, r.avg_ticket, r.trade_name, r.category, r.short_desc FROM segmented
), presentable AS (
  SELECT taxpayer_id, legal_name, trade_name, regime, kind, activity, balance, avg_ticket AS avg_ticket_2025,
         revenue AS revenue_2025, category, short_desc
  FROM seg WHERE category IS NULL OR category NOT IN ('CONSTRUCCION', 'SERVICIOS PROFESIONALES Y CIENTIFICOS',
    'ACTIVIDADES INMOBILIARIAS', 'ASOCIACIONES Y ORGANIZACIONES', 'ELECTRICIDAD, GAS Y AGUA', 'ADMINISTRACION PUBLICA',
    'SERVICIOS ADMINISTRATIVOS Y DE APOYO', 'ALQUILER DE BIENES', 'MINERIA Y EXTRACCION', 'GESTION DE RESIDUOS',
    'SERVICIOS PERSONALES', 'SERVICIOS HOSPITALARIOS')
), final AS (
  SELECT * FROM presentable WHERE kind = 'PERSONA NATURAL'
  UNION ALL
  SELECT * FROM presentable WHERE kind = 'SOCIEDAD' AND taxpayer_id IN (
    SELECT TRY_CAST(trim(numero_ruc) AS BIGINT) FROM contact_reload
    WHERE regexp_matches(trim(numero_ruc), '^[0-9]+$') AND TRY_CAST(trim(numero_ruc) AS BIGINT) IS NOT NULL)
)
SELECT taxpayer_id, rep_id FROM seg WHERE taxpayer_id IN (SELECT taxpayer_id FROM final)
