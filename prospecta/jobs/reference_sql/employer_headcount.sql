-- Per employer: payroll rows, distinct numeric person ids, and those with an email.
WITH p AS (
  SELECT ruc_empleador,
         CASE WHEN regexp_matches(trim(cedula_afiliado), '^[0-9]+$') THEN TRY_CAST(trim(cedula_afiliado) AS BIGINT) END AS person,
         coalesce(trim(email_afiliado) <> '', false) AS has_email
  FROM payroll_affiliates
)
SELECT ruc_empleador, count(*) AS rows, count(DISTINCT person) AS affiliates,
       count(DISTINCT CASE WHEN has_email THEN person END) AS with_email
FROM p GROUP BY ruc_empleador
