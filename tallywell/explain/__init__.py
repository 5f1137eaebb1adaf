"""Scoring and per-row explanation of saved tree ensembles and linear models."""
