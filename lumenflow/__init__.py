"""lumenflow: film-catalog analytics, text statistics and device telemetry on Spark.

The package is organised as

* ``sources``   - declared schemas, table readers, CSV and text-file round trips, stream readers;
* ``functions`` - reusable ``Column`` expressions (tags, decades, tokens, topics, payload checks);
* ``operators`` - ``DataFrame -> DataFrame`` transforms, one per analysis;
* ``plans``     - ready-made jobs over a folder of tables, each a function of ``(spark, data_dir)``;
* ``streaming`` - Structured Streaming jobs (telemetry gateway, visit counters, traffic monitor).

Every transform is lazy, uses built-in Spark SQL functions, and leaves physical planning to Catalyst.
"""

__version__ = "0.1.0"
