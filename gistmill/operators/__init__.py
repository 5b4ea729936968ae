"""Text-mining operators: functions from DataFrames to DataFrames and fitted models."""
