"""Sources and sinks: schemas, topics, record formats, stored tables and text files."""
