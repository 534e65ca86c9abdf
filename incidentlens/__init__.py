"""Analytics of cybersecurity incident records on Apache Spark.

The library reads incident deliveries (feed rows and CSV export lines),
cleans and types them, and runs the incident analyses as DataFrame jobs:
counts, means, rankings, trends, data-quality profiles, streaming updates
and learned models.  See the README for the list of jobs.
"""
