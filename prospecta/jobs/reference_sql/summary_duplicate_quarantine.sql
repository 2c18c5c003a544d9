-- Row contents of the monthly summaries occurring more than once, with their copies.
SELECT tabla_origen, ruc, codigo_establecimiento, id_establecimiento, numero_facturas,
       total_facturas, ticket_promedio, count(*) AS copies
FROM site_month_summary
GROUP BY ALL HAVING count(*) > 1
