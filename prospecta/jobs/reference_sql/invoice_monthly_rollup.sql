-- Site-month invoice count, amount and mean ticket from first-loaded invoices.
WITH first_loads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ruc_vendedor, numero_comprobante ORDER BY cargado_en) AS rn
    FROM invoices
  ) WHERE rn = 1
), r AS (
  SELECT CASE WHEN regexp_matches(trim(id_establecimiento), '^[0-9]+$') THEN TRY_CAST(trim(id_establecimiento) AS BIGINT) END AS site_id,
         printf('%04d/%02d', anio, mes) AS period, total
  FROM first_loads
)
SELECT site_id, period, count(*) AS invoice_count, CAST(sum(total) AS DOUBLE) AS amount,
       CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS avg_ticket
FROM r WHERE site_id IS NOT NULL GROUP BY site_id, period
