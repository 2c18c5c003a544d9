-- Distinct integer keys per list.
SELECT DISTINCT lista, CAST(trim(numero_ruc) AS BIGINT) AS numero_ruc
FROM key_list
WHERE regexp_matches(trim(numero_ruc), '^[0-9]+$')
