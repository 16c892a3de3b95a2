"""Denormalized treatment documents: one record per treatment, for partners without access to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stewardlake.functions.cleaning import parse_survey_date
from stewardlake.operators.sizing import broadcast_if_small
from stewardlake.sources.formats import GZIPPED_JSON_LINES, FileFormat
from stewardlake.sources.landing import Landing
from stewardlake.sources.store import Step, Store, append, replace
from stewardlake.warehouse.star import enrich_treatments

TREATMENT_DOCUMENTS = "treatment_documents"

_CARE_SETTING_COLUMNS = (
    "survey_date",
    "medical_specialty_type AS unit_medical_specialty_type",
    "nbr_of_doctors AS unit_nbr_of_doctors",
    "nbr_of_pharmacists AS unit_nbr_of_pharmacists",
    "institution_name",
    "institution_subtype_code",
    "country_code AS institution_country_code",
    "country_name AS institution_country_name",
    "sub_region_code AS institution_sub_region_code",
    "sub_region_name AS institution_sub_region_name",
)


def treatment_documents(landing: Landing) -> DataFrame:
    """Join each treatment to its patient, unit and institution (31 fields), without validating flags or codes.

    The sub-region comes from the institution, whereas the star schema derives it from the institution's country.
    """
    countries_df = landing.countries.selectExpr(
        "iso AS country_code", "name AS country_name"
    )

    def join_lookups(df: DataFrame) -> DataFrame:
        return (
            df.join(broadcast_if_small(countries_df), "country_code", "left")
            .join(broadcast_if_small(landing.subregions), "sub_region_code", "left")
            .withColumn("survey_date", parse_survey_date(col("survey_date")))
        )

    docs_df = enrich_treatments(
        landing, join_lookups, _CARE_SETTING_COLUMNS
    ).withColumnRenamed("id", "treatment_id")
    return docs_df.drop("outpatient_id", "unit_registration_id", "exported_at")


def open_collection(
    spark: SparkSession, path: str, file_format: FileFormat = GZIPPED_JSON_LINES
) -> Store:
    """Open the store for the `TREATMENT_DOCUMENTS` table. Null fields are kept; the default format is gzipped JSON."""
    return Store(spark, path, file_format)


def offload_documents(
    landing: Landing,
    collection: Store,
    replace_all: bool = False,
    step: Step | None = None,
) -> DataFrame:
    """Append the documents to the collection, or overwrite it if `replace_all` is set, and return its contents."""
    if not collection.has_done(step):
        write_op = replace if replace_all else append
        collection.commit(
            write_op(TREATMENT_DOCUMENTS, treatment_documents(landing)), step=step
        )
    return collection.read(TREATMENT_DOCUMENTS)
