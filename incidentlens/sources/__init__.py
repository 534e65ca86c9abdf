"""Readers of the incident tables and CSV files, report and table sinks,
and the staging-and-rename publishing of output folders."""
