"""Readers and writers: JSON deliveries, CSV exports, result tables and fitted state."""
