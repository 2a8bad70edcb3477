"""Sources and sinks: text lines, sensor line parsing, CSV, topics, sinks."""
