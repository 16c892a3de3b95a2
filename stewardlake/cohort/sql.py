"""Reference DuckDB SQL that the tests use to verify the cohort extraction queries."""

EXTRACT_SURVEYS = """
SELECT id, id_inquiry, id_institution FROM surveys WHERE id_inquiry BETWEEN 30 AND 37 AND outpatients_included = 1
"""

EXTRACT_INSTITUTIONS = f"""
SELECT i.institution_id, left(md5(i.institution_name), 8) AS institution_name, i.country_code, c.sub_region_code,
       i.institution_subtype_code
FROM institutions i JOIN countries c ON c.iso = i.country_code
WHERE i.institution_subtype_code IN (SELECT code FROM code_lists WHERE list_name = 'subtype')
  AND i.institution_id IN (SELECT id_institution FROM ({EXTRACT_SURVEYS}))
"""

EXTRACT_UNITS = f"""
SELECT DISTINCT * FROM unit_registrations WHERE survey_id IN (SELECT id FROM ({EXTRACT_SURVEYS}))
"""
