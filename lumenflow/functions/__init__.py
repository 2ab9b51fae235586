"""Reusable ``Column`` expressions. All are built-in Spark SQL functions except the payload
inspection, which follows Python's JSON grammar and runs as an Arrow-batched pandas UDF."""
