"""Storage layer for loads: catalog tables, run snapshots, the control table and the load log."""
