"""Operators: functions from DataFrames to DataFrames, built from Spark's own expressions."""
