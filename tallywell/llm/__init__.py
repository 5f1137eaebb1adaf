"""Operators that turn a raw corpus into training data. Nothing else in the library imports this package."""
