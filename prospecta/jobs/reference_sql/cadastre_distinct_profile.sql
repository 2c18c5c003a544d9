-- Distinct combinations of the cadastre's attribute columns.
SELECT DISTINCT cod_estado_contribuyente, estado_contribuyente, cod_clase_contribuyente,
       clase_contribuyente, obligado, cod_tipo_contribuyente, tipo_contribuyente, codigo_ciiu,
       actividad_economica, agente_retencion, especial
FROM cadastre
