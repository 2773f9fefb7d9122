"""Operational reports built from the control table and the load log."""
