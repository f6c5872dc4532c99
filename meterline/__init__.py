"""Taxi trip analytics on Spark: bronze and silver layers, profiles, reports and a trip duration model."""

__version__ = "0.1.0"
