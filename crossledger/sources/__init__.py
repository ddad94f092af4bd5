"""Reading source tables, exporting reports and serving stored snapshots."""
