"""Ready-made jobs over a folder of input tables. Every public function here takes
``(spark, data_dir)`` and returns a DataFrame; jobs that write tables put them in a fresh run folder
under the session's shared checkpoint folder (``spark.checkpoint.dir``)."""
