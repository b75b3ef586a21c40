"""Sources and sinks: table definitions, the warehouse, delimited files and databases."""
