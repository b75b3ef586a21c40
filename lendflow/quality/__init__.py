"""Data quality controls: copy reconciliation, profiling, referential integrity and auditing."""
