"""Job definitions: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables (see ``sources.tables``). Jobs that write output take an ``out_dir``, and
scoring jobs take a ``model_path`` that overrides the model stored with the inputs. Jobs with a
``prepared_dir`` can read the output of ``prepare_serving_data`` instead of the raw archive and weather.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
