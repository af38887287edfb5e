"""The batch jobs, one package per subject.

In each package, ``jobs`` holds the entry points, which take a session and a data folder, read
the tables and publish results. The other modules hold the logic, from DataFrames to DataFrames,
and ``sql`` holds the plain-SQL definitions that the tests compare it with.
"""
