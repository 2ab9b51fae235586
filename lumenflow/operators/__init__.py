"""DataFrame transforms: each takes and returns DataFrames, so it runs on any source."""
