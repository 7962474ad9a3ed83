"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir`` and never modify their input. The ``.sql`` files define the same results declaratively.
"""
