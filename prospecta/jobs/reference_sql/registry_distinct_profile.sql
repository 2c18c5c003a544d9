-- Distinct combinations of the registry's status, activity, kind, regime and tax-flag columns.
SELECT DISTINCT cod_estado_contribuyente, estado_contribuyente, cod_estado_establecimiento,
       estado_establecimiento, actividad_economica, cod_tipo_contribuyente, tipo_contribuyente,
       cod_clase_contribuyente, clase_contribuyente, categoria, obligado_llevar_contabilidad,
       agente_retencion, contribuyente_especial
FROM taxpayer_registry
