"""DuckDB reference SQL that the tests use to verify the results of the warehouse queries."""

CURRENT_TREATMENTS = """
SELECT * FROM treatments QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1
"""

# Parses survey_date to a timestamp. Expects unit_registrations to be aliased as `u`.
SURVEY_TIMESTAMP_EXPR = r"""
CASE WHEN regexp_full_match(u.survey_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND u.survey_date NOT LIKE '0000%' THEN TRY_CAST(u.survey_date AS TIMESTAMP) END
"""

PARSE_SURVEY_DATES = f"""
SELECT DISTINCT id, u.survey_date AS raw_date, {SURVEY_TIMESTAMP_EXPR} AS survey_date,
       CASE WHEN {SURVEY_TIMESTAMP_EXPR} IS NOT NULL THEN 'ok'
            WHEN coalesce(u.survey_date, '') IN ('', 'NULL') THEN 'missing' ELSE 'invalid' END AS date_status
FROM unit_registrations u
"""

_NUMBERED_COUNTRIES = """
SELECT *, row_number() OVER (ORDER BY iso, name NULLS FIRST, sub_region_code NULLS FIRST) - 1 AS geographic_id
FROM countries
"""


def _build_type_validation_sql(query: str, **constraints: int | str) -> str:
    """Wrap `query` to cast decimals and add reject_reason. Each constraint is a max string length or a decimal type."""
    checks, casts = [], []
    for name, constraint in constraints.items():
        if isinstance(constraint, int):
            checks.append(
                f"CASE WHEN length({name}) > {constraint} THEN '{name}: too_long' END"
            )
        else:
            cast = f"TRY_CAST({name}::DOUBLE AS {constraint})"
            checks.append(
                f"CASE WHEN {name} IS NOT NULL AND {cast} IS NULL THEN '{name}: overflow' END"
            )
            casts.append(f"{cast} AS {name}")
    replace_sql = f"REPLACE ({', '.join(casts)})" if casts else ""
    return f"SELECT * {replace_sql}, nullif(concat_ws('; ', {', '.join(checks)}), '') AS reject_reason FROM ({query})"


def _build_code_dimension_sql(list_name: str) -> str:
    query = f"SELECT id AS {list_name}_id, code, label FROM code_lists WHERE list_name = '{list_name}'"
    return _build_type_validation_sql(query, code=50, label=200)


# All input rows for each star schema table, with reject_reason set on those that fail validation.
STAGED_ROWS = {
    "dim_patient": _build_type_validation_sql(
        "SELECT id AS patient_id, age_group, gender, symptom_codes FROM outpatients",
        patient_id=36,
        age_group=20,
        gender=20,
        symptom_codes=500,
    ),
    "dim_geographic": _build_type_validation_sql(
        f"""
        SELECT geographic_id, iso AS country_iso, name AS country_name, sub_region_code, r.label AS sub_region_name
        FROM ({_NUMBERED_COUNTRIES}) LEFT JOIN code_lists r ON r.list_name = 'subregion' AND r.code = sub_region_code
        """,
        geographic_id="DECIMAL(5,0)",
        country_iso=36,
        country_name=50,
        sub_region_code=10,
        sub_region_name=50,
    ),
    "dim_survey": _build_type_validation_sql(
        """
        SELECT id AS survey_id,
               CASE WHEN id_inquiry BETWEEN 30 AND 36 THEN 2024 + (id_inquiry - 30) // 3 ELSE 2026 END AS year,
               CASE WHEN id_inquiry BETWEEN 30 AND 36 THEN 1 + id_inquiry % 3 ELSE 2 END AS period_seq_number
        FROM surveys
        """,
        year="DECIMAL(4,0)",
        period_seq_number="DECIMAL(2,0)",
    ),
    "dim_department": _build_type_validation_sql(
        """
        SELECT u.id AS department_id, u.medical_specialty_type AS medical_specialty_type_code, nbr_of_doctors,
               nbr_of_pharmacists, i.institution_id, i.institution_name, i.institution_subtype_code
        FROM unit_registrations u
        LEFT JOIN surveys s ON s.id = u.survey_id
        LEFT JOIN institutions i ON i.institution_id = s.id_institution
        """,
        department_id=36,
        medical_specialty_type_code=50,
        nbr_of_doctors="DECIMAL(2,0)",
        nbr_of_pharmacists="DECIMAL(2,0)",
        institution_name=50,
        institution_subtype_code=30,
    ),
    "dim_diagnosis": _build_code_dimension_sql("diagnosis"),
    "dim_indication": _build_code_dimension_sql("indication"),
    "fact_treatments": _build_type_validation_sql(
        f"""
        SELECT t.id AS treatment_id, p.weight AS patient_weight, p.birth_weight AS patient_birth_weight,
               t.* EXCLUDE (id, outpatient_id, diagnosis_code, indication_code) REPLACE (
                   coalesce(therapy_intended_duration_known IN ('1', 'Y')
                            OR lower(therapy_intended_duration_known) = 'yes', false) AS therapy_intended_duration_known
               ),
               t.outpatient_id, d.code AS diagnosis_id, n.code AS indication_id,
               c.geographic_id::VARCHAR AS geographic_id, u.survey_id::VARCHAR AS survey_id,
               p.unit_registration_id AS department_id
        FROM treatments t
        LEFT JOIN outpatients p ON p.id = t.outpatient_id
        LEFT JOIN unit_registrations u ON u.id = p.unit_registration_id
        LEFT JOIN surveys s ON s.id = u.survey_id
        LEFT JOIN institutions i ON i.institution_id = s.id_institution
        LEFT JOIN ({_NUMBERED_COUNTRIES}) c ON c.iso = i.country_code
        LEFT JOIN code_lists d ON d.list_name = 'diagnosis' AND d.code = t.diagnosis_code
        LEFT JOIN code_lists n ON n.list_name = 'indication' AND n.code = t.indication_code
        """,
        treatment_id=36,
        patient_weight="DECIMAL(5,2)",
        patient_birth_weight="DECIMAL(5,2)",
        atc5_code=20,
        prescription_type=20,
        single_unit_dose="DECIMAL(10,2)",
        dose_unit=20,
        daily_doses="DECIMAL(5,0)",
        therapy_intended_duration="DECIMAL(5,2)",
        reason_in_notes=20,
        reference_guideline_exists=20,
        drug_according_to_guideline=20,
        dose_according_to_guideline=20,
        duration_according_to_guideline=20,
        roa_according_to_guideline=20,
        outpatient_id=40,
        diagnosis_id=40,
        indication_id=40,
        department_id=40,
    ),
}

LOADED_ROWS = {table: f"""
    SELECT COLUMNS(lambda name: name NOT IN ('reject_reason', 'exported_at')) FROM ({query}) WHERE reject_reason IS NULL
    """ for table, query in STAGED_ROWS.items()}

DIM_PATIENT = LOADED_ROWS["dim_patient"]
DIM_GEOGRAPHIC = LOADED_ROWS["dim_geographic"]
DIM_SURVEY = LOADED_ROWS["dim_survey"]
DIM_DEPARTMENT = LOADED_ROWS["dim_department"]
FACT_TREATMENTS = LOADED_ROWS["fact_treatments"]

WAREHOUSE_QUARANTINE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, reject_reason, count(*) AS row_count
    FROM ({query}) WHERE reject_reason IS NOT NULL GROUP BY reject_reason
    """ for table, query in STAGED_ROWS.items())

RESOLVE_PATIENT_KEYS = f"""
SELECT p.id AS patient_id, u.survey_id, c.geographic_id::INTEGER AS geographic_id
FROM outpatients p
LEFT JOIN unit_registrations u ON u.id = p.unit_registration_id
LEFT JOIN surveys s ON s.id = u.survey_id
LEFT JOIN institutions i ON i.institution_id = s.id_institution
LEFT JOIN ({_NUMBERED_COUNTRIES}) c ON c.iso = i.country_code
"""

FLAT_TREATMENT_DOCUMENTS = f"""
SELECT t.id AS treatment_id, t.* EXCLUDE (id, outpatient_id, exported_at),
       p.age_group AS patient_age_group, p.gender AS patient_gender, p.weight AS patient_weight,
       p.birth_weight AS patient_birth_weight, p.symptom_codes AS patient_symptom_codes,
       {SURVEY_TIMESTAMP_EXPR} AS survey_date, u.medical_specialty_type AS unit_medical_specialty_type,
       u.nbr_of_doctors AS unit_nbr_of_doctors, u.nbr_of_pharmacists AS unit_nbr_of_pharmacists,
       i.institution_name, i.institution_subtype_code, i.country_code AS institution_country_code,
       c.name AS institution_country_name, i.sub_region_code AS institution_sub_region_code,
       r.label AS institution_sub_region_name
FROM treatments t
LEFT JOIN outpatients p ON p.id = t.outpatient_id
LEFT JOIN unit_registrations u ON u.id = p.unit_registration_id
LEFT JOIN surveys s ON s.id = u.survey_id
LEFT JOIN institutions i ON i.institution_id = s.id_institution
LEFT JOIN countries c ON c.iso = i.country_code
LEFT JOIN code_lists r ON r.list_name = 'subregion' AND r.code = i.sub_region_code
"""

RUN_WAREHOUSE_SQL = f"""
SELECT g.sub_region_name, s.year::INTEGER AS year, i.label AS indication, count(*) AS treatments,
       count(*) FILTER (f.therapy_intended_duration > 7) AS long_courses, count(DISTINCT f.outpatient_id) AS patients
FROM ({FACT_TREATMENTS}) f
LEFT JOIN ({DIM_GEOGRAPHIC}) g ON g.geographic_id = f.geographic_id::BIGINT
LEFT JOIN ({DIM_SURVEY}) s ON s.survey_id = f.survey_id::BIGINT
LEFT JOIN ({LOADED_ROWS["dim_indication"]}) i ON i.code = f.indication_id
GROUP BY ALL
"""

REPLICA_CHANGE_FEED = f"""
WITH latest AS ({CURRENT_TREATMENTS}),
earlier AS (
    SELECT * FROM treatments WHERE exported_at < TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1
),
cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (exported_at))::VARCHAR FROM (FROM latest UNION ALL FROM earlier))
    UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (id)))
),
differences AS (
    SELECT id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM (SELECT id, name FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL HAVING count(*) > 1) GROUP BY id
)
SELECT id, CASE WHEN changed_columns IS NULL THEN 'insert' ELSE 'update' END AS change_type, changed_columns,
       exported_at
FROM latest LEFT JOIN differences USING (id)
WHERE changed_columns IS NOT NULL OR id NOT IN (SELECT id FROM earlier)
"""

EXPORT_COLUMNAR_JSON = """
SELECT row_index // 1000 AS block, column_name, row_index, value
FROM (
    SELECT row_number() OVER (ORDER BY id) - 1 AS row_index, COLUMNS(*)::VARCHAR
    FROM (SELECT DISTINCT * FROM unit_registrations)
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_index)))
"""

SCAN_WAREHOUSE_TABLE = f"""
SELECT * REPLACE (
    patient_weight::VARCHAR::FLOAT AS patient_weight, patient_birth_weight::VARCHAR::FLOAT AS patient_birth_weight,
    single_unit_dose::VARCHAR::FLOAT AS single_unit_dose, daily_doses::INTEGER AS daily_doses,
    therapy_intended_duration::VARCHAR::FLOAT AS therapy_intended_duration
)
FROM ({FACT_TREATMENTS})
"""

TREATMENT_CUBE = f"""
SELECT sub_region_code, country_iso, year, period_seq_number, drug_class, atc5_code,
       ['country_iso', 'sub_region_code', '', 'all'][grouping(sub_region_code, country_iso) + 1] AS place_level,
       ['period_seq_number', 'year', '', 'all'][grouping(year, period_seq_number) + 1] AS time_level,
       ['atc5_code', 'drug_class', '', 'all'][grouping(drug_class, atc5_code) + 1] AS drug_level,
       count(*) AS treatments, count(days) AS timed_treatments, sum(days)::DECIMAL(20,2) AS therapy_days
FROM (
    SELECT g.sub_region_code, g.country_iso, s.year::INTEGER AS year, s.period_seq_number::INTEGER AS period_seq_number,
           left(f.atc5_code, 3) AS drug_class, f.atc5_code, f.therapy_intended_duration AS days
    FROM ({FACT_TREATMENTS}) f
    LEFT JOIN ({DIM_GEOGRAPHIC}) g ON g.geographic_id = f.geographic_id::BIGINT
    LEFT JOIN ({DIM_SURVEY}) s ON s.survey_id = f.survey_id::BIGINT
)
GROUP BY ROLLUP (sub_region_code, country_iso), ROLLUP (year, period_seq_number), ROLLUP (drug_class, atc5_code)
HAVING count(*) > 0
"""
