"""Models trained on the billing tables and the load log, each in a few passes over all rows."""
