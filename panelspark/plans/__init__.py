"""Predefined queries: functions that take a SparkSession and the folder of input tables.

Queries that write also take an ``output`` folder, which defaults to a new scratch folder.
Queries expressible in SQL have a reference in ``sql/{name}.sql`` that the tests compare against.
"""
