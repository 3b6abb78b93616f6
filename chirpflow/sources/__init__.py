"""Sources and sinks: table folders, archives, message topics and the tweet store."""
