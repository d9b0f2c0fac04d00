"""Batch jobs.

Each job is a function that takes DataFrames, plus a store or output folder if it writes data. A matching entry point
takes ``(spark, data_dir)`` and runs the job on a folder of input tables. Entry points that write data accept the
output location as ``target``, which defaults to the shared scratch folder.
"""
