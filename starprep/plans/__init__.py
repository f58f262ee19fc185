"""Batch jobs over property listings.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also take
``output_dir``. Each ``*_sql`` module defines the matching job module's results in DuckDB SQL.
"""
