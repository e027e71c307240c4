"""Runnable queries: each function takes a SparkSession and a folder of tables.

A plan reads the raw tables it needs from the folder, builds the clean model
and returns the analysis as a DataFrame.  Plans that publish or save results
also take an output folder.  Each module keeps, beside its plans, DuckDB SQL
that states the same result independently; the test suite compares the two.
"""
