"""Predefined queries over a directory of tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a
full job write to a new directory under ``spark.checkpoint.dir`` and return the job's stored
output.
"""
