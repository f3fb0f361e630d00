"""Readers and writers: Parquet tables, raw CSV and ZIP deliveries, experiment stores."""
