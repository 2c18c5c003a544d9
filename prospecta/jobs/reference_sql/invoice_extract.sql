-- Invoice rows of 2025 (all sites), ids as text, total as double, load time dropped.
SELECT dia, mes, anio, numero_comprobante, codigo_establecimiento, tipo_id_comprador, id_comprador,
       id_establecimiento, ruc_vendedor, CAST(total AS DOUBLE) AS total
FROM invoices WHERE anio = 2025 AND mes BETWEEN 1 AND 12
