-- One row per invoice identity: its last-loaded row.
WITH last_loads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ruc_vendedor, numero_comprobante ORDER BY cargado_en DESC) AS rn
    FROM invoices
  ) WHERE rn = 1
)
SELECT dia, mes, anio, numero_comprobante, codigo_establecimiento, tipo_id_comprador, id_comprador, id_establecimiento, ruc_vendedor, total, cargado_en FROM last_loads
