"""Sources and sinks: stored tables, SQL with bound parameters, JDBC, exports."""
