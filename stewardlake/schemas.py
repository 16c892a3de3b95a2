"""Declared schemas of the input tables. Nothing is inferred, so opening a table runs no job."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()
VECTOR = ArrayType(FLOAT)


def struct(**columns: DataType) -> StructType:
    """A schema with the given columns, in the order written."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def without(schema: StructType, *names: str) -> StructType:
    """`schema` less the named columns."""
    return StructType([field for field in schema if field.name not in names])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """`schema` followed by more columns."""
    return StructType([*schema, *struct(**columns)])


# The six prescribing quality indicators recorded for every treatment.
INDICATORS = (
    "reason_in_notes",
    "reference_guideline_exists",
    "drug_according_to_guideline",
    "dose_according_to_guideline",
    "duration_according_to_guideline",
    "roa_according_to_guideline",
)

TREATMENTS = struct(
    id=TEXT,
    outpatient_id=TEXT,
    atc5_code=TEXT,
    prescription_type=TEXT,
    single_unit_dose=FLOAT,
    dose_unit=TEXT,
    daily_doses=FLOAT,
    therapy_intended_duration_known=TEXT,
    therapy_intended_duration=FLOAT,
    diagnosis_code=TEXT,
    indication_code=TEXT,
    **dict.fromkeys(INDICATORS, TEXT),
    exported_at=TIME,
)
OUTPATIENTS = struct(
    id=TEXT,
    unit_registration_id=TEXT,
    age_group=TEXT,
    gender=TEXT,
    weight=FLOAT,
    birth_weight=FLOAT,
    symptom_codes=TEXT,
)
UNIT_REGISTRATIONS = struct(
    id=TEXT,
    survey_id=LONG,
    survey_date=TEXT,
    medical_specialty_type=TEXT,
    nbr_of_doctors=INT,
    nbr_of_pharmacists=INT,
)
SURVEYS = struct(id=LONG, id_inquiry=INT, id_institution=LONG, outpatients_included=INT)
INSTITUTIONS = struct(
    institution_id=LONG,
    institution_name=TEXT,
    country_code=TEXT,
    sub_region_code=TEXT,
    institution_subtype_code=TEXT,
)
COUNTRIES = struct(iso=TEXT, name=TEXT, sub_region_code=TEXT)
SUBREGIONS = struct(sub_region_code=TEXT, sub_region_name=TEXT)
CODE_LISTS = struct(id=LONG, list_name=TEXT, code=TEXT, label=TEXT)

DOCUMENT_CATALOG = struct(
    id=TEXT,
    filename=TEXT,
    title=TEXT,
    language=TEXT,
    doc_type=TEXT,
    version=INT,
    status=TEXT,
    chunk_count=INT,
    created_at=TIME,
    updated_at=TIME,
)
CHUNK_VECTORS = struct(
    chunk_id=TEXT,
    doc_id=TEXT,
    filename=TEXT,
    text=TEXT,
    chunk_index=INT,
    language=TEXT,
    doc_type=TEXT,
    embedding=VECTOR,
)
DOCUMENT_REQUESTS = struct(
    request_id=LONG,
    requested_at=TIME,
    request_type=TEXT,
    doc_id=TEXT,
    filename=TEXT,
    title=TEXT,
    language=TEXT,
    doc_type=TEXT,
    file_bytes=BYTES,
)
QUESTIONS = struct(
    question_id=LONG,
    asked_at=TIME,
    question=TEXT,
    language=TEXT,
    top_k=INT,
    embedding=VECTOR,
    logged_reply=TEXT,
)
SITE_PAGES = struct(
    fetch_id=LONG,
    base_url=TEXT,
    url=TEXT,
    fetched_at=TIME,
    http_status=INT,
    content_type=TEXT,
    body=BYTES,
)

TABLES = {
    "treatments": TREATMENTS,
    "outpatients": OUTPATIENTS,
    "unit_registrations": UNIT_REGISTRATIONS,
    "surveys": SURVEYS,
    "institutions": INSTITUTIONS,
    "countries": COUNTRIES,
    "code_lists": CODE_LISTS,
    "document_catalog": DOCUMENT_CATALOG,
    "chunk_vectors": CHUNK_VECTORS,
    "document_requests": DOCUMENT_REQUESTS,
    "questions": QUESTIONS,
    "site_pages": SITE_PAGES,
}
