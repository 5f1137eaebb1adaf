"""Questionnaire analytics on Spark: response ingestion, wellbeing prediction and model explanation."""

__version__ = "0.1.0"
