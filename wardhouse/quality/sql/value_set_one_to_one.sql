SELECT 'name_maps_to_multiple_oids' AS violation_type, value_set_name AS value,
       count(DISTINCT value_set_oid) AS cardinality
FROM ref_value_sets GROUP BY value_set_name HAVING count(DISTINCT value_set_oid) > 1
UNION ALL
SELECT 'oid_maps_to_multiple_names', value_set_oid, count(DISTINCT value_set_name)
FROM ref_value_sets GROUP BY value_set_oid HAVING count(DISTINCT value_set_name) > 1
