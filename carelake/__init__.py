"""carelake: a Spark-native clinical lakehouse.

Raw patient, encounter and vital-sign records land as text; carelake cleans them
into typed silver tables, builds patient and provider marts, checks data
quality, keeps an ingestion audit trail and publishes results as Parquet, CSV,
warehouse tables and FHIR JSON.  Every job is a composition of DataFrame
operations, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
