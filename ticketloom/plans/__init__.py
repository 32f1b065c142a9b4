"""Jobs that persist their output: the four pipeline stages and their load and export jobs.

Each job function takes ``(spark, data_dir)``, runs on the input tables and returns its result. Output is written
under ``output_dir`` if provided, so that a later run can resume, and otherwise to a new subdirectory of the
cluster's checkpoint directory.
"""
