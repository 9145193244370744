"""Reading the raw business tables with their declared schemas."""
