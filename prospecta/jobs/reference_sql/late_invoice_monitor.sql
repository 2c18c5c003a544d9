-- Invoices and amount per issue month and load-delay bucket, first load per identity.
WITH first_loads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ruc_vendedor, numero_comprobante ORDER BY cargado_en) AS rn
    FROM invoices
  ) WHERE rn = 1
), d AS (
  SELECT anio, mes, total,
         epoch_us(cargado_en) - CAST(date_diff('day', DATE '1970-01-01', make_date(anio, mes, dia)) AS BIGINT) * 86400000000 AS delay
  FROM first_loads WHERE (mes BETWEEN 1 AND 12 AND anio BETWEEN 1 AND 9999 AND dia BETWEEN 1 AND day(last_day(make_date(anio, mes, 1))))
)
SELECT anio, mes,
       CASE WHEN delay < 2 * 86400000000 THEN 'on_time' WHEN delay <= 30 * 86400000000 THEN 'late' ELSE 'very_late' END AS bucket,
       count(*) AS invoices, CAST(sum(total) AS DOUBLE) AS amount
FROM d GROUP BY ALL
