"""Denormalize the source system's geography tables into the inputs for cohort extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame


def locate_institutions(
    institutions: DataFrame,
    level3: DataFrame,
    level2: DataFrame,
    level1: DataFrame,
    countries: DataFrame,
    continents: DataFrame,
    subtypes: DataFrame,
) -> DataFrame:
    """Enrich institutions (id, name, nuts_level3_code, institution_subtype) with country, sub-region and subtype.

    Each region level has a `code` and a parent code; the top level references a country's `iso`. `continents` has
    (iso2, sub_region_code) and `subtypes` has (id, code). Institutions with an unmatched key in any join are dropped.
    """
    # Join the small lookup tables first, so institutions go through two joins instead of six.
    regions = (
        level3.selectExpr("code AS nuts_level3_code", "nuts_level2_code")
        .join(
            level2.selectExpr("code AS nuts_level2_code", "nuts_level1_code"),
            "nuts_level2_code",
        )
        .join(
            level1.selectExpr("code AS nuts_level1_code", "country_code"),
            "nuts_level1_code",
        )
        .join(countries.selectExpr("iso AS country_code"), "country_code")
        .join(
            continents.selectExpr("iso2 AS country_code", "sub_region_code"),
            "country_code",
        )
    )
    subtype_codes = subtypes.selectExpr(
        "id AS institution_subtype", "code AS institution_subtype_code"
    )
    return (
        institutions.join(regions, "nuts_level3_code")
        .join(subtype_codes, "institution_subtype")
        .selectExpr(
            "id AS institution_id",
            "name AS institution_name",
            "country_code",
            "sub_region_code",
            "institution_subtype_code",
        )
    )


def locate_countries(countries: DataFrame, continents: DataFrame) -> DataFrame:
    """Map countries (iso, name, continent) to sub-regions using `continents` (m49_code, sub_region_code).

    Unmatched countries and duplicates are dropped.
    """
    sub_region_lookup = continents.selectExpr(
        "m49_code AS continent", "sub_region_code"
    ).dropna()
    return (
        countries.join(sub_region_lookup, "continent")
        .select("iso", "name", "sub_region_code")
        .distinct()
    )


def get_distinct_sub_regions(continents: DataFrame) -> DataFrame:
    """Return the distinct (sub_region_code, sub_region_name) pairs with a non-null code."""
    return (
        continents.select("sub_region_code", "sub_region_name")
        .dropna(subset="sub_region_code")
        .distinct()
    )
