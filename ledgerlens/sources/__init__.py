"""Sources and sinks: table scans, raw export parsing and the incremental stores."""
