-- Representative ids padded to ten digits; individuals without one derive it from the tax id.
WITH d AS (
  SELECT DISTINCT numero_ruc, tipo_contribuyente, identificacion_representante_legal AS raw_id
  FROM taxpayer_registry
), p AS (
  SELECT *, CAST(CASE WHEN regexp_matches(trim(raw_id), '^[0-9]+$') THEN TRY_CAST(trim(raw_id) AS BIGINT) END AS VARCHAR) AS t
  FROM d
)
SELECT numero_ruc, tipo_contribuyente, raw_id,
       CASE WHEN tipo_contribuyente = 'PERSONA NATURAL' AND t IS NULL
            THEN substr(lpad(CAST(numero_ruc AS VARCHAR), 13, '0'), 1, 10)
            WHEN length(t) < 10 THEN lpad(t, 10, '0') ELSE t END AS rep_id
FROM p
