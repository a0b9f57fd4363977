"""Analyses: functions from typed DataFrames to result DataFrames."""
