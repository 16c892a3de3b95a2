"""What the audits compute, stated in DuckDB SQL. The tests hold the queries to it."""

from stewardlake.schemas import INDICATORS, TABLES, TEXT
from stewardlake.warehouse.sql import CURRENT_TREATMENTS, SURVEY_TIMESTAMP_EXPR

# Per table and column, the longest text or the decimal type that the warehouse takes.
_COLUMN_LIMITS = {
    "treatments": {
        "id": 36,
        "outpatient_id": 40,
        **dict.fromkeys(
            ("atc5_code", "prescription_type", "dose_unit", *INDICATORS), 20
        ),
        "single_unit_dose": "DECIMAL(10,2)",
        "daily_doses": "DECIMAL(5,0)",
        "therapy_intended_duration": "DECIMAL(5,2)",
    },
    "outpatients": {
        "id": 36,
        "unit_registration_id": 40,
        "age_group": 20,
        "gender": 20,
        "symptom_codes": 500,
        "weight": "DECIMAL(5,2)",
        "birth_weight": "DECIMAL(5,2)",
    },
    "unit_registrations": {
        "id": 36,
        "medical_specialty_type": 50,
        "nbr_of_doctors": "DECIMAL(2,0)",
        "nbr_of_pharmacists": "DECIMAL(2,0)",
    },
}


def _type_violations_sql(table: str, column: str, limit: int | str) -> str:
    if isinstance(limit, int):
        problem = "too_long"
        condition = f"length({column}) > {limit}"
    else:
        problem = "overflow"
        condition = (
            f"{column} IS NOT NULL AND TRY_CAST({column}::DOUBLE AS {limit}) IS NULL"
        )
    return f"""
    SELECT '{table}' AS source_table, id AS row_id, '{column}' AS column_name, '{problem}' AS problem,
           count(*) AS row_count
    FROM {table} WHERE {condition} GROUP BY id
    """


WAREHOUSE_TYPE_VIOLATIONS = " UNION ALL ".join(
    _type_violations_sql(table, column, limit)
    for table, limits in _COLUMN_LIMITS.items()
    for column, limit in limits.items()
)

AUDIT_LANDING_LINKS = " UNION ALL ".join(
    f"""
    SELECT '{link}' AS link, count(*) AS child_rows, count(*) - count(key) AS null_rows,
           count(key) FILTER (parents = 0) AS orphan_rows, count(DISTINCT key) FILTER (parents = 0) AS orphan_keys,
           count(*) FILTER (parents > 1) AS multiplied_rows
    FROM (
        SELECT {link} AS key, (SELECT count(*) FROM {parent.split(".")[0]} WHERE {parent} = {link}) AS parents
        FROM {link.split(".")[0]}
    )
    """
    for link, parent in {
        "treatments.outpatient_id": "outpatients.id",
        "outpatients.unit_registration_id": "unit_registrations.id",
        "unit_registrations.survey_id": "surveys.id",
        "surveys.id_institution": "institutions.institution_id",
        "institutions.country_code": "countries.iso",
    }.items()
)

AUDIT_UNKNOWN_CODES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS code, count(*) AS row_count, count(DISTINCT id) AS treatment_count,
           (SELECT min(l.code) FROM code_lists l WHERE list_name = '{list_name}'
               AND lower(trim(l.code, ' ')) = lower(trim({column}, ' '))) AS suggestion
    FROM treatments
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT code FROM code_lists WHERE list_name = '{list_name}')
    GROUP BY {column}
    """
    for column, list_name in {
        "atc5_code": "antimicrobial",
        "diagnosis_code": "diagnosis",
        "indication_code": "indication",
    }.items()
)

AUDIT_SUB_REGIONS = f"""
SELECT i.institution_id, i.country_code, i.sub_region_code AS own_sub_region, c.sub_region_code AS country_sub_region,
       count(DISTINCT p.id) AS patients, count(DISTINCT t.id) AS treatments
FROM institutions i
JOIN countries c ON c.iso = i.country_code AND c.sub_region_code IS DISTINCT FROM i.sub_region_code
LEFT JOIN surveys s ON s.id_institution = i.institution_id
LEFT JOIN unit_registrations u ON u.survey_id = s.id
LEFT JOIN outpatients p ON p.unit_registration_id = u.id
LEFT JOIN ({CURRENT_TREATMENTS}) t ON t.outpatient_id = p.id
GROUP BY ALL
"""


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    markers = f"count(*) FILTER ({column} IN ('', 'NULL'))" if is_text else "NULL"
    longest = f"max(length({column}))" if is_text else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {markers}::BIGINT AS marker_count, {longest}::INTEGER AS max_length
    FROM {table}
    """


PROFILE_LANDING_COLUMNS = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType == TEXT)
    for table in ("treatments", "outpatients", "unit_registrations")
    for field in TABLES[table]
)

EXPORT_DELAYS = f"""
SELECT institution_id, count(*) AS treatments, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS upper_quartile_days, max(days)::INTEGER AS longest_days
FROM (
    SELECT s.id_institution AS institution_id, t.exported_at::DATE - ({SURVEY_TIMESTAMP_EXPR})::DATE AS days
    FROM (SELECT * FROM treatments QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at) = 1) t
    JOIN (SELECT DISTINCT * FROM outpatients) p ON p.id = t.outpatient_id
    JOIN (SELECT DISTINCT * FROM unit_registrations) u ON u.id = p.unit_registration_id
    JOIN surveys s ON s.id = u.survey_id
)
WHERE days IS NOT NULL GROUP BY institution_id
"""

DISCLOSURE_RISK = f"""
SELECT institution_id, count(*) AS patients, count(*) FILTER (alike = 1) AS unique_patients,
       count(*) FILTER (alike < 5) AS exposed_patients, exposed_patients / count(*) AS exposed_share
FROM (
    SELECT institution_id,
           count(*) OVER (
               PARTITION BY institution_id, {SURVEY_TIMESTAMP_EXPR}, medical_specialty_type, age_group, gender
           ) AS alike
    FROM (SELECT DISTINCT * FROM outpatients WHERE id IN (SELECT outpatient_id FROM treatments)) p
    JOIN (SELECT DISTINCT * FROM unit_registrations) u ON u.id = p.unit_registration_id
    JOIN surveys s ON s.id = u.survey_id
    JOIN institutions i ON i.institution_id = s.id_institution
)
GROUP BY institution_id
"""
