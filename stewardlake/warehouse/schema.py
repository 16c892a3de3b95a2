"""Star schema definitions: six dimension tables and the treatment fact table."""

from __future__ import annotations

from pyspark.sql.types import DecimalType, VarcharType

from stewardlake.schemas import BOOLEAN, INDICATORS, LONG, TEXT, struct

FACT = "fact_treatments"
QUARANTINE = "quarantine"

DIMENSIONS = {
    "dim_patient": struct(
        patient_id=VarcharType(36),
        age_group=VarcharType(20),
        gender=VarcharType(20),
        symptom_codes=VarcharType(500),
    ),
    "dim_geographic": struct(
        geographic_id=DecimalType(5),
        country_iso=VarcharType(36),
        country_name=VarcharType(50),
        sub_region_code=VarcharType(10),
        sub_region_name=VarcharType(50),
    ),
    "dim_survey": struct(
        survey_id=LONG, year=DecimalType(4), period_seq_number=DecimalType(2)
    ),
    "dim_department": struct(
        department_id=VarcharType(36),
        medical_specialty_type_code=VarcharType(50),
        nbr_of_doctors=DecimalType(2),
        nbr_of_pharmacists=DecimalType(2),
        institution_id=LONG,
        institution_name=VarcharType(50),
        institution_subtype_code=VarcharType(30),
    ),
    "dim_diagnosis": struct(
        diagnosis_id=LONG, code=VarcharType(50), label=VarcharType(200)
    ),
    "dim_indication": struct(
        indication_id=LONG, code=VarcharType(50), label=VarcharType(200)
    ),
}

# In the fact table, diagnosis_id and indication_id hold codes, so they join on the dimension's `code` column.
# geographic_id and survey_id are numeric strings and must be cast before joining.
FACT_SCHEMA = struct(
    treatment_id=VarcharType(36),
    patient_weight=DecimalType(5, 2),
    patient_birth_weight=DecimalType(5, 2),
    atc5_code=VarcharType(20),
    prescription_type=VarcharType(20),
    single_unit_dose=DecimalType(10, 2),
    dose_unit=VarcharType(20),
    daily_doses=DecimalType(5),
    therapy_intended_duration_known=BOOLEAN,
    therapy_intended_duration=DecimalType(5, 2),
    **dict.fromkeys(INDICATORS, VarcharType(20)),
    outpatient_id=VarcharType(40),
    diagnosis_id=VarcharType(40),
    indication_id=VarcharType(40),
    geographic_id=VarcharType(40),
    survey_id=VarcharType(40),
    department_id=VarcharType(40),
)

STAR = {**DIMENSIONS, FACT: FACT_SCHEMA}

QUARANTINE_SCHEMA = struct(table_name=TEXT, reject_reason=TEXT, rejected_row=TEXT)
