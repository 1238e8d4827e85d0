"""Schema definitions, readers and writers for tables and files."""
