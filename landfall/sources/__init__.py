"""Sources and sinks: declared-schema table reads, versioned table store, JDBC publishing."""
