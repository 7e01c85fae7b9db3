"""Workforce wellbeing analytics on Spark.

``plans.jobs`` holds one ready-to-run job per query; ``plans.etl`` the full
ETL runs; ``operators`` the DataFrame operators they are built from.
"""
