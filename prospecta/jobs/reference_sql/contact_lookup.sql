-- One contact row per employer whose registry representative is a payroll affiliate;
-- among several matches the smallest (address, representative, phone, email), missing first.
WITH employers AS (
  SELECT ruc_empleador, min(telefono_sucursal) AS telefono FROM payroll_affiliates GROUP BY ruc_empleador
), aff AS (
  SELECT cedula_afiliado AS person,
         arg_min(struct_pack(phone := telefono_afiliado, email := email_afiliado), struct_pack(f0 := telefono_afiliado IS NOT NULL, v0 := coalesce(telefono_afiliado, ''), f1 := email_afiliado IS NOT NULL, v1 := coalesce(email_afiliado, ''))) AS a
  FROM payroll_affiliates GROUP BY cedula_afiliado
), matches AS (
  SELECT r.numero_ruc AS employer, r.direccion_completa AS dir, r.identificacion_representante_legal AS rep,
         aff.a.phone AS phone, aff.a.email AS email
  FROM taxpayer_registry r JOIN aff ON aff.person = r.identificacion_representante_legal
  WHERE r.numero_ruc IN (SELECT ruc_empleador FROM employers)
), best AS (
  SELECT employer, arg_min(struct_pack(dir, rep, phone, email), struct_pack(f0 := dir IS NOT NULL, v0 := coalesce(dir, ''), f1 := rep IS NOT NULL, v1 := coalesce(rep, ''), f2 := phone IS NOT NULL, v2 := coalesce(phone, ''), f3 := email IS NOT NULL, v3 := coalesce(email, ''))) AS b
  FROM matches GROUP BY employer
)
SELECT employer AS numero_ruc, b.dir AS direccion_completa, '' AS email, b.rep AS cedula_representante_legal,
       e.telefono, b.phone AS telefono_representante, b.email AS email_representante
FROM best JOIN employers e ON e.ruc_empleador = best.employer
