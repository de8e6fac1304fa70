"""Sources and sinks: landed tables, parsed documents, the fetch client and result writers."""
