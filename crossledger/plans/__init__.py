"""The reconciliation reports, each a function of the source tables and its parameters."""
