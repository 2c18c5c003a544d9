-- Per seller: invoices, amount, final-consumer share and distinct identified buyers.
WITH first_loads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ruc_vendedor, numero_comprobante ORDER BY cargado_en) AS rn
    FROM invoices
  ) WHERE rn = 1
)
SELECT ruc_vendedor, count(*) AS invoices, CAST(sum(total) AS DOUBLE) AS amount,
       count(*) FILTER (WHERE coalesce(tipo_id_comprador = '07' OR id_comprador = '9999999999999', false)) AS final_consumer_invoices,
       count(*) FILTER (WHERE coalesce(tipo_id_comprador = '07' OR id_comprador = '9999999999999', false)) / count(*) AS final_consumer_share,
       count(DISTINCT CASE WHEN id_comprador <> '9999999999999' THEN id_comprador END) AS distinct_buyers
FROM first_loads GROUP BY ruc_vendedor
