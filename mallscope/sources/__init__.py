"""Data sources and sinks: table schemas, the warehouse, file feeds and exports."""
