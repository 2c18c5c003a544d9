-- Persons (numeric id) affiliated with two or more distinct employers.
WITH p AS (
  SELECT DISTINCT CASE WHEN regexp_matches(trim(cedula_afiliado), '^[0-9]+$') THEN TRY_CAST(trim(cedula_afiliado) AS BIGINT) END AS person_id,
         ruc_empleador
  FROM payroll_affiliates
)
SELECT person_id, count(*) AS employers, list_sort(list(ruc_empleador)) AS employer_list
FROM p WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) >= 2
