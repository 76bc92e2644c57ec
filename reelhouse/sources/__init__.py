"""Sources and sinks: catalog tables, delimited text, deliveries, external targets."""
