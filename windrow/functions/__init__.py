"""Column expressions for timestamps, binary data, Avro records, page lists and text."""
