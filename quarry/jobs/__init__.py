"""Runnable jobs: each takes a Spark session and a folder of Parquet tables."""
