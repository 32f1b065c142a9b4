"""Reports on businesses, tickets, issues and model performance.

Each report is a DataFrame transformation. Each module ends with one ``(spark, data_dir)`` entry point per report,
which runs it on the input tables.
"""
