"""Pipeline operators: DataFrame -> DataFrame functions usable in batch and streaming."""
