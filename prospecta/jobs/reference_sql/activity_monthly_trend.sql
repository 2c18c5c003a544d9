-- Selling sites, invoices and amount per activity and period.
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
)
SELECT activity, period, count(DISTINCT site_id) AS sites, sum(invoice_count) AS invoice_count, sum(amount) AS amount
FROM consolidated WHERE period IS NOT NULL GROUP BY activity, period
