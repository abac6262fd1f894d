"""Sources and sinks: CSV and JSON extracts, landing-area files, and table writers."""
