"""Structured Streaming jobs. Each uses ``foreachBatch`` with sinks that are exactly-once under
retries: a micro-batch writes only partitions tagged with its own batch id (rewritten on a retry),
and rows already stored by earlier batches are removed with an anti-join restricted to the days the
batch touches, so a restart from the checkpoint neither loses nor repeats rows."""
