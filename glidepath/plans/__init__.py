"""End-to-end jobs: each composes operators into one lazy plan.

Functions named after a job take ``(spark, data_dir)`` and return the job's
result as a DataFrame; ``data_dir`` holds the raw tables as
``<name>.parquet``. Jobs that write (publishing, ingestion) write under the
session's checkpoint folder and return what they wrote.
"""
