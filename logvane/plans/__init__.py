"""The jobs.  Each public job is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is the folder holding one ``<table>.parquet`` dataset per landed
table.  Module constants ending in ``_SQL`` state the same results in plain
SQL over tables registered under their own names; the tests compare the two.
"""
