"""DataFrame-to-DataFrame operators over cells, records, key ranges and sketches."""
