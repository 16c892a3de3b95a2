"""Export a self-contained star schema and the six reports for each partner as a single CSV snapshot."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    explode,
    lit,
    split_part,
    url_decode,
)

from stewardlake.functions.cleaning import pseudonymize
from stewardlake.operators.salting import salted_join
from stewardlake.operators.sizing import broadcast_if_small
from stewardlake.plans.publishing import REPORTS
from stewardlake.session import materialize, run_concurrently, temporary_scratch
from stewardlake.sources.filesystem import Folder, generate_staging_name
from stewardlake.sources.formats import COMMA_DELIMITED
from stewardlake.warehouse.loading import Warehouse
from stewardlake.warehouse.schema import FACT

MARTS = "partners"
# Capped because each partner has its own directories, which the driver moves into place.
MAX_PARTNERS = 1000


def partners_by_sub_region(warehouse: Warehouse) -> DataFrame:
    """Return a (partner, country_iso) mapping with one partner per sub-region, named by its code."""
    return warehouse.read("dim_geographic").selectExpr(
        "sub_region_code AS partner", "country_iso"
    )


def deliver_partner_marts(
    warehouse: Warehouse, partners: DataFrame, folder: str
) -> DataFrame:
    """Write FOLDER/partners/PARTNER/DATASET and return the row counts read back from the output.

    `partners` holds (partner, country_iso) rows. Each mart contains the partner's countries, their treatments, the
    patients, departments and surveys those reference, both code lists, and the reports on that data. Institution names
    are pseudonymized. Each dataset is computed once for all partners. The output is staged and replaces the entire
    previous delivery only once it is complete.
    """
    spark = warehouse.spark
    target = Folder(warehouse.spark, folder)
    staging_dir = generate_staging_name()
    partners = partners.dropna(subset="partner").distinct()
    names = sorted(
        name for (name,) in partners.select("partner").distinct().take(MAX_PARTNERS + 1)
    )
    if len(names) > MAX_PARTNERS:
        raise ValueError(f"A delivery serves at most {MAX_PARTNERS} partners")
    name_array = lit(names).cast("array<string>")
    indexed_partners = partners.withColumn(
        "partner", array_position(name_array, col("partner")).cast("int") - 1
    )

    def write_dataset(dataset: str) -> None:
        df = datasets[dataset]
        dataset_dir = f"{staging_dir}/{dataset}"
        COMMA_DELIMITED.write(df, target.child(dataset_dir), partition_by=["partner"])
        for index, name in enumerate(names):
            output_dir = f"{staging_dir}/{MARTS}/{partner_folder(name)}/{dataset}"
            if target.has(f"{dataset_dir}/partner={index}"):
                target.publish(f"{dataset_dir}/partner={index}", output_dir)
            else:
                target.publish_text(
                    f"{output_dir}/header.csv",
                    ",".join(df.drop("partner").columns) + "\n",
                )

    with temporary_scratch(spark):
        datasets = _build_partner_star_schemas(warehouse, indexed_partners, len(names))
        datasets |= _build_partner_reports(datasets, len(names))
        run_concurrently(spark, write_dataset, datasets)
    target.publish_text(f"{staging_dir}/{MARTS}/_SUCCESS", "")
    target.supersede(f"{staging_dir}/{MARTS}", MARTS)

    def read_record_counts(dataset: str) -> DataFrame:
        """Return a count of 1 per written record, plus a 0 per partner so empty datasets are still reported."""
        paths = [
            target.child(f"{MARTS}/{partner_folder(name)}/{dataset}") for name in names
        ]
        df = COMMA_DELIMITED.read(
            spark, paths, datasets[dataset].drop("partner").schema
        )
        partner_dirs = lit([partner_folder(name) for name in names]).cast(
            "array<string>"
        )
        partner_dir = url_decode(
            split_part(col("_metadata.file_path"), lit("/"), lit(-3))
        )
        counts = df.select(
            element_at(
                name_array, array_position(partner_dirs, partner_dir).cast("int")
            ),
            lit(1),
        )
        zeros = spark.range(1, numPartitions=1).select(
            explode(name_array).alias("partner"), lit(0).alias("records")
        )
        return zeros.union(counts).withColumn("dataset", lit(dataset))

    record_counts = reduce(DataFrame.union, map(read_record_counts, datasets))
    return record_counts.groupBy("partner", "dataset").agg(
        F.sum("records").alias("row_count")
    )


def partner_folder(name: str) -> str:
    """Percent-encode a partner name as a directory name that is never hidden or empty."""
    return quote(name, safe="").replace(".", "%2E").replace("_", "%5F") or "%"


def _build_partner_star_schemas(
    warehouse: Warehouse, partners: DataFrame, num_partners: int
) -> dict[str, DataFrame]:
    """Build the seven star schema tables, repeating each row for every `partner` index that receives it."""
    tables = warehouse.read_all()
    iso_match = col("country_iso").eqNullSafe(col("owned"))
    countries = (
        tables["dim_geographic"]
        .join(partners.withColumnRenamed("country_iso", "owned"), iso_match)
        .drop("owned")
    )
    geo_keys = materialize(
        countries.selectExpr("bigint(geographic_id) AS place", "partner").distinct()
    )
    geo_match = col("geographic_id").try_cast("bigint") == col("place")
    facts = tables[FACT].join(broadcast_if_small(geo_keys), geo_match).drop("place")

    def get_referenced_rows(dimension: str, foreign_key_expr: str) -> DataFrame:
        join_key, *_ = columns = tables[dimension].columns
        referenced_keys = facts.selectExpr(
            f"{foreign_key_expr} AS {join_key}", "partner"
        ).distinct()
        return salted_join(tables[dimension], referenced_keys, join_key).select(
            *columns, "partner"
        )

    departments = get_referenced_rows("dim_department", "department_id")
    return {
        "dim_patient": materialize(get_referenced_rows("dim_patient", "outpatient_id")),
        "dim_geographic": countries,
        "dim_survey": get_referenced_rows(
            "dim_survey", "try_cast(survey_id AS bigint)"
        ),
        "dim_department": departments.withColumn(
            "institution_name", pseudonymize(col("institution_name"))
        ),
        "dim_diagnosis": _replicate_to_all_partners(
            tables["dim_diagnosis"], num_partners
        ),
        "dim_indication": _replicate_to_all_partners(
            tables["dim_indication"], num_partners
        ),
        FACT: facts,
    }


def _build_partner_reports(
    tables: dict[str, DataFrame], num_partners: int
) -> dict[str, DataFrame]:
    spark = tables[FACT].sparkSession
    # No report counts an all-null row, but it ensures a partner with no treatments gets empty bins and statistics.
    placeholders = _replicate_to_all_partners(
        spark.range(1, numPartitions=1).drop("id"), num_partners
    )

    def build_report(name: str) -> DataFrame:
        table, report_fn = REPORTS[name]
        df = Warehouse.for_analysis(tables[table]).unionByName(
            placeholders, allowMissingColumns=True
        )
        return report_fn(df, by=["partner"])

    return dict(zip(REPORTS, run_concurrently(spark, build_report, REPORTS)))


def _replicate_to_all_partners(df: DataFrame, num_partners: int) -> DataFrame:
    return df.withColumn(
        "partner", explode(lit(list(range(num_partners))).cast("array<int>"))
    )
