"""End-to-end jobs over a folder of named tables.

Every public job takes ``(spark, base_dir)`` and returns a DataFrame. Jobs
that store results write them below ``spark.checkpoint.dir`` and return the
stored rows read back.
"""
