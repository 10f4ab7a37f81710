"""Predefined analyses over a directory of Parquet tables.

Each analysis takes a SparkSession and the data directory, and returns a DataFrame. The directory
must contain whichever of these tables the analysis reads, as ``<name>.parquet``:

- ``reviews``: exported reviews, typed but not cleaned
- ``review_feed``: change feed of new and updated reviews
- ``score_log``: probabilities predicted by classifiers
- ``saved_model``: a persisted linear classifier as ``(feature, idf, weight)``
- ``landing_lines``: archived lines of landing files as ``(file_name, line)``

A review is *usable* if its rating and body are non-null. Analyses that write output take a storage
``root``, which defaults to a temporary directory kept for the lifetime of the application.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function provides an
independent DuckDB reference query, and the tests compare the two.
"""
