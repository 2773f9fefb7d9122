"""Consumption baselines: reference values for readings under quality review."""
