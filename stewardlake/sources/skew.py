"""Hot key detection for the chain of joins from treatments to institutions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stewardlake.operators.salting import MAX_HOT_KEYS, HotKeys, hot_keys
from stewardlake.session import run_concurrently


class SkewProfile:
    """Cached hot keys per join column. Each column is sampled on first use, and small tables are not sampled."""

    def __init__(
        self,
        treatments: DataFrame,
        patients: DataFrame,
        units: DataFrame,
        surveys: DataFrame,
    ) -> None:
        self._treatments = treatments
        self._patients = patients
        self._units = units
        self._surveys = surveys

    def sample_all(self) -> None:
        """Eagerly compute all uncached hot keys, sampling concurrently."""
        uncached = {
            name
            for name, member in vars(SkewProfile).items()
            if isinstance(member, cached_property)
        } - set(vars(self))
        derived = {"units_of_treatments"}
        for names in (uncached - derived, uncached & derived):
            run_concurrently(
                self._patients.sparkSession, lambda name: getattr(self, name), names
            )

    @cached_property
    def patients_of_treatments(self) -> HotKeys:
        """Patient IDs referenced by many treatments, such as a placeholder for an unknown patient."""
        return hot_keys(self._treatments, "outpatient_id")

    @cached_property
    def units_of_patients(self) -> HotKeys:
        """Units with many patients."""
        return hot_keys(self._patients, "unit_registration_id")

    @cached_property
    def units_of_treatments(self) -> HotKeys:
        """Units with many treatments: those with many patients, or with a patient who has many treatments."""
        hot_patients = self.patients_of_treatments
        patient_units_df = self._patients.filter(
            col("id").isin(list(hot_patients))
        ).select("id", "unit_registration_id")
        unit_by_patient = (
            dict(patient_units_df.distinct().take(MAX_HOT_KEYS)) if hot_patients else {}
        )
        hot_units = dict(self.units_of_patients)
        for patient_id, num_salts in hot_patients.items():
            unit_id = unit_by_patient.get(patient_id)
            hot_units[unit_id] = max(num_salts, hot_units.get(unit_id, 1))
        return hot_units

    @cached_property
    def surveys_of_units(self) -> HotKeys:
        """Surveys with many units."""
        return hot_keys(self._units, "survey_id")

    @cached_property
    def institutions_of_surveys(self) -> HotKeys:
        """Institutions with many surveys."""
        return hot_keys(self._surveys, "id_institution")

    @cached_property
    def repeated_patients(self) -> HotKeys:
        """Patients with many duplicate rows."""
        return hot_keys(self._patients, "id")

    @cached_property
    def repeated_units(self) -> HotKeys:
        """Units with many duplicate rows."""
        return hot_keys(self._units, "id")
