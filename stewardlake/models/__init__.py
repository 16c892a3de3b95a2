"""Spark ML models trained on the prescribing data and the questions."""
