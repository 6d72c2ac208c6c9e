"""Layered batch preparation of a film and TV title catalogue on Apache Spark.

Delivery batches are combined into a bronze table, cleaned into a silver
table and summarised into gold, inside per-project layer schemas.  All work is
expressed with DataFrame and Spark SQL operations so it runs distributed.
"""
