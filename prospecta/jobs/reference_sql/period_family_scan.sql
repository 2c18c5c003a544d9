-- Summary rows of the 2025 monthly sources, with origin and period label.
SELECT tabla_origen AS origin, replace(regexp_extract(tabla_origen, '(\d{4}_\d{2})$', 1), '_', '/') AS periodo,
       ruc, codigo_establecimiento, id_establecimiento, numero_facturas, total_facturas, ticket_promedio
FROM site_month_summary WHERE tabla_origen LIKE 'resumen\_establecimiento\_2025\_%' ESCAPE '\'
