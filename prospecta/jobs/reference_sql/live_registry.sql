-- Registry rows whose status is neither null nor SUSPENDIDO (ignoring case and trailing spaces).
SELECT numero_ruc, numero_establecimiento, razon_social, nombre_fantasia_comercial,
       clase_contribuyente, tipo_contribuyente, actividad_economica
FROM taxpayer_registry
WHERE estado_contribuyente IS NOT NULL AND upper(rtrim(estado_contribuyente)) <> 'SUSPENDIDO'
