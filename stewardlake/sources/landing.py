"""The landing zone: seven pipe-delimited datasets exported from the operational system to load the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stewardlake import schemas
from stewardlake.functions.cleaning import NULL_MARKERS
from stewardlake.session import materialize, run_concurrently
from stewardlake.sources.delimited import read_delimited
from stewardlake.sources.filesystem import Folder, generate_staging_name
from stewardlake.sources.formats import DENSE_PARQUET, PIPE_DELIMITED
from stewardlake.sources.skew import SkewProfile
from stewardlake.sources.tables import Tables, subregions


class Dataset(NamedTuple):
    """A landing dataset's base file name, schema and non-nullable columns."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()


# Exports go to this subfolder so that a single rename publishes all seven datasets.
CURRENT_EXPORT = "current"

DATASETS = {
    "treatments": Dataset(
        "Outpatient_Treatments", schemas.without(schemas.TREATMENTS, "exported_at")
    ),
    "patients": Dataset("Outpatient_Registrations", schemas.OUTPATIENTS),
    "units": Dataset("Unit_Registrations", schemas.UNIT_REGISTRATIONS, ("survey_id",)),
    "surveys": Dataset(
        "Surveys",
        schemas.without(schemas.SURVEYS, "outpatients_included"),
        ("id", "id_inquiry", "id_institution"),
    ),
    "institutions": Dataset("Institutions", schemas.INSTITUTIONS, ("institution_id",)),
    "countries": Dataset("Countries", schemas.COUNTRIES),
    "subregions": Dataset("Subregions", schemas.SUBREGIONS),
}


@dataclass(frozen=True)
class Landing:
    """The seven landing datasets. Each has a foreign key to the next: treatment to patient, patient to unit, etc."""

    treatments: DataFrame
    patients: DataFrame
    units: DataFrame
    surveys: DataFrame
    institutions: DataFrame
    countries: DataFrame
    subregions: DataFrame
    # Treatments joined to patients and units, if materialized for reuse across jobs.
    joined_treatments: DataFrame | None = None

    @classmethod
    def from_tables(cls, tables: Tables) -> Landing:
        """Build the datasets directly from the Parquet tables. Treatments retain their `exported_at` column."""
        return cls(
            treatments=tables["treatments"],
            patients=tables["outpatients"],
            units=tables["unit_registrations"],
            surveys=tables["surveys"],
            institutions=tables["institutions"],
            countries=tables["countries"],
            subregions=subregions(tables["code_lists"]),
        )

    @cached_property
    def skew(self) -> SkewProfile:
        """Hot keys for the joins between these datasets."""
        return SkewProfile(self.treatments, self.patients, self.units, self.surveys)

    def parsed_once(self) -> Landing:
        """Materialize the datasets as Parquet in the shared folder so samples and joins do not reparse the files."""

        def materialize_dataset(key: str) -> DataFrame:
            return materialize(getattr(self, key), file_format=DENSE_PARQUET)

        materialized_dfs = run_concurrently(
            self.treatments.sparkSession, materialize_dataset, DATASETS
        )
        return Landing(**dict(zip(DATASETS, materialized_dfs)))


def write_landing(landing: Landing, path: str) -> None:
    """Write all seven datasets to PATH/current/NAME.csv, replacing any previous export as a whole."""
    spark = landing.treatments.sparkSession
    folder = Folder(spark, path)
    staging_name = generate_staging_name()

    def write_dataset(key: str) -> None:
        name, schema, _ = DATASETS[key]
        PIPE_DELIMITED.write(
            getattr(landing, key).select(*schema.names),
            folder.child(f"{staging_name}/{name}.csv"),
        )

    run_concurrently(spark, write_dataset, DATASETS)
    folder.supersede(staging_name, CURRENT_EXPORT)


def read_landing(
    spark: SparkSession, path: str, null_markers: Sequence[str] = NULL_MARKERS
) -> Landing:
    """Read all seven datasets, failing fast if a dataset or column is missing."""
    dfs = run_concurrently(
        spark, lambda key: read_dataset(spark, path, key, null_markers), DATASETS
    )
    return Landing(**dict(zip(DATASETS, dfs)))


def read_dataset(
    spark: SparkSession, path: str, key: str, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Read one of `DATASETS`, either written by `write_landing` or delivered as a file or folder named NAME.csv."""
    dataset = DATASETS[key]
    folder = Folder(spark, path)
    name = (
        f"{CURRENT_EXPORT}/{dataset.name}.csv"
        if folder.has(CURRENT_EXPORT)
        else f"{dataset.name}.csv"
    )
    if not folder.has(name):
        raise FileNotFoundError(f"The landing file {folder.child(name)} is missing")
    return read_delimited(
        spark,
        [folder.child(name)],
        dataset.schema,
        PIPE_DELIMITED,
        dataset.required,
        null_markers,
    )
