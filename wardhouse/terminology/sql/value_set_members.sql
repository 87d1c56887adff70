-- Each code, under the URI of its system, once per value set that it is in.
SELECT DISTINCT value_set_oid, fhir_uri AS code_system, code
FROM ref_value_sets JOIN ref_code_system_map ON code_system_oid = vsac_oid
WHERE code IS NOT NULL
