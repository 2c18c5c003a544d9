-- Buyer-seller pairs between taxpayers from first-loaded invoices with a tax-id buyer.
WITH first_loads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ruc_vendedor, numero_comprobante ORDER BY cargado_en) AS rn
    FROM invoices
  ) WHERE rn = 1
), r AS (
  SELECT CASE WHEN regexp_matches(trim(id_comprador), '^[0-9]+$') THEN TRY_CAST(trim(id_comprador) AS BIGINT) END AS buyer_ruc,
         CASE WHEN regexp_matches(trim(ruc_vendedor), '^[0-9]+$') THEN TRY_CAST(trim(ruc_vendedor) AS BIGINT) END AS seller_ruc,
         CASE WHEN (mes BETWEEN 1 AND 12 AND anio BETWEEN 1 AND 9999 AND dia BETWEEN 1 AND day(last_day(make_date(anio, mes, 1)))) THEN make_date(anio, mes, dia) END AS d, total
  FROM first_loads WHERE tipo_id_comprador = '04' AND id_comprador IS NOT NULL
)
SELECT buyer_ruc, seller_ruc, count(*) AS invoices, CAST(sum(total) AS DOUBLE) AS amount,
       min(d) AS first_issue, max(d) AS last_issue
FROM r WHERE buyer_ruc IS NOT NULL AND seller_ruc IS NOT NULL AND d IS NOT NULL
GROUP BY buyer_ruc, seller_ruc
