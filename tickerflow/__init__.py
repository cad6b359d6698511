"""tickerflow: market quotes, price alerts, daily bars and news digests on Spark.

The package is organised by role:

* ``sources``   – declared-schema readers and decoders for landed data
                  (tick messages, vendor responses, registration forms).
* ``functions`` – column expressions shared by many jobs (rounding, thresholds,
                  time-zone rendering, HTML escaping).
* ``operators`` – pure ``DataFrame -> DataFrame`` transformations.
* ``sinks``     – idempotent writers (insert-if-absent, outbox, partitioned logs).
* ``plans``     – end-to-end jobs of ``(spark, tables_dir, **params)`` that read
                  the tables, compose operators and return a DataFrame.
* ``streaming`` – Structured Streaming versions of the tick, alert and board jobs.
"""

__version__ = "0.1.0"
