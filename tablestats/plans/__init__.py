"""Batch jobs: one function per report, each ``(spark, data_dir) -> DataFrame``
over the Parquet tables of ``data_dir``, plus writers where the job delivers files."""
