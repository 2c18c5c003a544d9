-- One row per registered taxpayer with sites, billing, balance, contact and payroll presence.
WITH base AS (
  SELECT numero_ruc,
         arg_min_null(razon_social, numero_establecimiento) AS legal_name,
         arg_min_null(tipo_contribuyente, numero_establecimiento) AS kind,
         arg_min_null(clase_contribuyente, numero_establecimiento) AS regime,
         arg_min_null(estado_contribuyente, numero_establecimiento) AS status,
         count(DISTINCT numero_establecimiento) AS sites,
         count(DISTINCT CASE WHEN estado_establecimiento = 'ABIERTO' THEN numero_establecimiento END) AS open_sites
  FROM taxpayer_registry GROUP BY numero_ruc
), sales AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END AS numero_ruc,
    CASE WHEN regexp_matches(trim(codigo_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(codigo_establecimiento) AS BIGINT) END AS site,
    CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS site_id,
    replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS periodo,
    numero_facturas, CAST(total_facturas AS DOUBLE) AS amount, CAST(ticket_promedio AS DOUBLE) AS ticket
  FROM site_month_summary
), billed AS (
  SELECT s.numero_ruc, count(DISTINCT s.site) AS selling_sites, count(DISTINCT periodo) AS months_billed, sum(amount) AS total_amount
  FROM sales s
  WHERE EXISTS (SELECT 1 FROM taxpayer_registry r WHERE r.numero_ruc = s.numero_ruc AND r.numero_establecimiento = s.site)
  GROUP BY s.numero_ruc
), aff AS (
  SELECT ruc_empleador, count(DISTINCT cedula_afiliado) AS affiliates FROM payroll_affiliates GROUP BY 1
)
SELECT b.numero_ruc, legal_name, kind, regime, status, sites, open_sites,
       coalesce(selling_sites, 0) AS selling_sites, coalesce(months_billed, 0) AS months_billed, total_amount,
       b.numero_ruc IN (SELECT ruc FROM balance_accounts WHERE cuenta = 'CUENTA_401' AND ruc IS NOT NULL) AS has_balance_401,
       b.numero_ruc IN (SELECT TRY_CAST(trim(numero_ruc) AS BIGINT) FROM contact_reload
                        WHERE regexp_matches(trim(numero_ruc), '^[0-9]+$') AND TRY_CAST(trim(numero_ruc) AS BIGINT) IS NOT NULL) AS has_contact,
       coalesce(a.affiliates, 0) AS affiliates
FROM base b LEFT JOIN billed USING (numero_ruc) LEFT JOIN aff a ON a.ruc_empleador = b.numero_ruc
