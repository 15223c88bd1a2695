"""Jobs over the marketplace tables: the order-value table, reports, checks and whole runs.

Functions named ``run_<job>`` take a session and the folder holding the raw Parquet
tables and return the job's result as a DataFrame; the other functions take and return
DataFrames so they can be reused over catalog tables.
"""
