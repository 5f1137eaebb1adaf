"""Classifiers and feature selectors that train multiple models in shared passes over the data."""
