"""Warehouse jobs: setup, control-table driven refresh, validation and repair."""
