"""Spark-native jobs that turn raw business exports into tested, analysis-ready tables.

The package is organised by concern:

- ``sources``: readers for Parquet tables, CSV, delimited text, whole-file JSON, numbered text lines and HTTP.
- ``sinks``: table writers (replace, append, quarantine pairs, quoted delimited text, star-schema reloads).
- ``functions``: column expressions (strict number and date-time parsing, whitespace stripping, log-line patterns).
- ``operators``: reusable DataFrame operators (deduplication, dense ordered keys, data-quality checks, top-k).
- ``plans``: the business jobs (retail models, e-commerce marts, store sales cleaning and star schema, JSON order
  documents, weather payloads, application logs, churn copy, credential-marker scan).
- ``streaming``: Structured Streaming versions of the incremental jobs.

Every job is a composition of plain functions from DataFrames to DataFrames; I/O sits at the edges.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
