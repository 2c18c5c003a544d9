-- The monthly summary with decimals widened to double.
SELECT tabla_origen, ruc, codigo_establecimiento, id_establecimiento, numero_facturas,
       CAST(total_facturas AS DOUBLE) AS total_facturas, CAST(ticket_promedio AS DOUBLE) AS ticket_promedio
FROM site_month_summary
