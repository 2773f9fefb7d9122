"""Data quality: target table checks, source audits and quality-review reports."""
