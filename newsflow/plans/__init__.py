"""End-to-end jobs over a folder of input tables.

Each public job takes ``(spark, base_dir, ...)``, where ``base_dir`` holds one Parquet
dataset per input table (see :mod:`newsflow.catalog`), and returns a DataFrame.
Jobs that must leave files behind (snapshots, models, stream outputs) write them
under a fresh folder of the session's work root (:func:`newsflow.session.fresh_dir`)
unless a target folder is given.
"""
