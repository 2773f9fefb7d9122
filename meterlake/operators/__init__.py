"""Reusable DataFrame transformations, independent of billing logic and table storage."""
