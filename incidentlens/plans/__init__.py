"""The incident jobs: core analyses and their reports, further analytics,
data quality, ingestion, estimates and models, with reference SQL beside
them; ``queries`` binds every job to a folder of tables."""
