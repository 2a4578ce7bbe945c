"""Sources and sinks for change logs and dimensions."""
