"""Batch jobs over the bank's tables.

Every job takes ``(spark, data_dir)`` and returns its main result as a DataFrame. Jobs that also
produce fitted artifacts, reports or additional tables save them under an optional ``output_dir``.
"""
