-- Each revision with the value of the lowest active rule for its unit.
SELECT r.*, (SELECT arg_min(u.mapping_ref_value, u.mapping_id) FROM unit_rules u
             WHERE u.valid_to IS NULL AND u.source_value = r.unit) AS standard_unit
FROM point_revisions r
