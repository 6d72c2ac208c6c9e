"""Runnable jobs: each takes a Spark session and the folder of delivered tables and returns a DataFrame."""
