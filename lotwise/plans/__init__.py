"""Parcel jobs built from the operators.

Each `run_*` function takes a SparkSession and `Settings`, writes its outputs, and returns the primary one.
"""
