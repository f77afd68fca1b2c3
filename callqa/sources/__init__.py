"""Sources and sinks: landed files, stored tables and their writers."""
