-- (tax id, year) groups with more than one main-account row.
SELECT ruc, anio, count(*) AS rows, count(DISTINCT valor) AS distinct_values,
       min(valor) AS min_value, max(valor) AS max_value
FROM balance_accounts WHERE cuenta = 'CUENTA_401'
GROUP BY ruc, anio HAVING count(*) > 1
