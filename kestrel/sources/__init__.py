"""Sources and sinks: labelled tables, CSV uploads, topic dumps, request logs."""
