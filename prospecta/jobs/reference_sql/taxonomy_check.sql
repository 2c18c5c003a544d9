-- Lookup problems: repeated activities, blank categories, live activities not covered.
SELECT 'duplicate_activity' AS problem, actividad_economica FROM activity_lookup GROUP BY 2 HAVING count(*) > 1
UNION
SELECT 'blank_category', actividad_economica FROM activity_lookup WHERE tipo_actividad IS NULL OR trim(tipo_actividad) = ''
UNION
SELECT 'missing_activity', r.actividad_economica FROM (
  SELECT DISTINCT actividad_economica FROM taxpayer_registry
  WHERE estado_contribuyente IS NOT NULL AND upper(rtrim(estado_contribuyente)) <> 'SUSPENDIDO'
    AND actividad_economica IS NOT NULL
) r WHERE r.actividad_economica NOT IN (SELECT actividad_economica FROM activity_lookup WHERE actividad_economica IS NOT NULL)
