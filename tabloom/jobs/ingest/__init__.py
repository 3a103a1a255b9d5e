"""Batch and streaming CSV ingestion into typed tables, with a quarantine for invalid lines."""

from tabloom.jobs.ingest.batch import csv_schema_inference, patients_csv_ingest
from tabloom.jobs.ingest.continuous import csv_stream_load

__all__ = ["csv_schema_inference", "csv_stream_load", "patients_csv_ingest"]
