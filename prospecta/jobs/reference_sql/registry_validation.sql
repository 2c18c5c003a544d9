-- Registry sites breaking a validation rule.
SELECT numero_ruc, numero_establecimiento, 'repeated_row' AS rule FROM taxpayer_registry GROUP BY 1, 2 HAVING count(*) > 1
UNION SELECT numero_ruc, numero_establecimiento, 'null_status' FROM taxpayer_registry WHERE estado_contribuyente IS NULL
UNION SELECT numero_ruc, numero_establecimiento, 'unknown_status' FROM taxpayer_registry
  WHERE estado_contribuyente IS NOT NULL AND upper(trim(estado_contribuyente)) NOT IN ('ACTIVO', 'SUSPENDIDO', 'PASIVO')
UNION SELECT numero_ruc, numero_establecimiento, 'blank_kind' FROM taxpayer_registry
  WHERE tipo_contribuyente IS NULL OR trim(tipo_contribuyente) = ''
UNION SELECT numero_ruc, numero_establecimiento, 'blank_site_name' FROM taxpayer_registry
  WHERE nombre_fantasia_comercial IS NULL OR trim(nombre_fantasia_comercial) = ''
UNION SELECT numero_ruc, numero_establecimiento, 'bad_representative' FROM taxpayer_registry
  WHERE tipo_contribuyente = 'SOCIEDAD' AND (identificacion_representante_legal IS NULL
        OR NOT regexp_matches(identificacion_representante_legal, '^[0-9]{10}$'))
