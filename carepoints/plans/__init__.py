"""Runnable jobs over a folder of tables.

Each function takes a session and the folder holding the tables (one
``<name>.parquet`` per table) and returns the job's result DataFrame.
Parameters default to the standard run of that report; pass others to
change the period, income, department or selection.
"""
