"""Prescribing statistics: the six daily reports and the research tables."""
