-- Total amount and invoice count per taxpayer over all monthly rows.
SELECT CASE WHEN regexp_matches(trim(ruc), '^[0-9]+$') THEN TRY_CAST(trim(ruc) AS BIGINT) END AS numero_ruc,
       sum(CAST(total_facturas AS DOUBLE)) AS total_amount, sum(numero_facturas) AS invoice_count
FROM site_month_summary GROUP BY 1
