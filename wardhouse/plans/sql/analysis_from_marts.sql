WITH reported AS (
    SELECT 'cms122_rate' AS report, 'all' AS item, to_json(r) AS metrics FROM cms122_rate r
    UNION ALL
    SELECT 'hba1c_summary', 'all', to_json(r) FROM hba1c_summary r
    UNION ALL
    SELECT 'cms122_numerator_breakdown', category, to_json({patient_count: patient_count, pct: pct})
    FROM cms122_numerator_breakdown
    UNION ALL
    SELECT 'cms122_funnel', CAST(step_number AS VARCHAR),
           to_json({patient_count: patient_count, matches_measure: CAST(matches_measure AS INTEGER)})
    FROM cms122_funnel
    UNION ALL
    SELECT 'hba1c_histogram', CAST(bin_index AS VARCHAR),
           to_json({bin_start: bin_start, bin_end: bin_end, value_count: value_count, density: density})
    FROM hba1c_histogram
    UNION ALL
    SELECT 'cms122_pathway_audit', pathway,
           to_json({patients: count(*), inconsistent: count(*) FILTER (NOT consistent)})
    FROM cms122_pathway_audit GROUP BY pathway
)
SELECT report, item, metric, CAST(metrics ->> metric AS DOUBLE) AS value
FROM (SELECT *, unnest(json_keys(metrics)) AS metric FROM reported)
