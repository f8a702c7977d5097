"""Data sources and sinks: raw tables, CSV exports, bus messages and the warehouse."""
