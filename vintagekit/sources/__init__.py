"""Sources and sinks: table readers, the landing CSV dialects, archive landing and snapshot exports."""
