"""End-to-end jobs.

Each job has a DataFrame form (inputs are DataFrames, the result is a
DataFrame) and a ``*_job(spark, tables_dir, ...)`` form that reads the stored
feed tables of a folder (see ``presswatch.sources.tables``) and writes what the
job owns under the session's output folder (see ``presswatch.session``).
"""
