"""Batch jobs.  Each job takes a session and the folder holding the tables.

Jobs read only the tables they need and return a DataFrame; nothing is
collected to Spark's driver.  Parameters have the defaults a deployment uses.
"""
