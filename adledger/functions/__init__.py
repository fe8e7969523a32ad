"""Column expressions: payload decoding, timeline keys, cell text, time buckets."""
