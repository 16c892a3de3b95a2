"""Extraction of the pseudonymised outpatient cohort from the operational tables."""
