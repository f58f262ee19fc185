"""Readers and writers for CSV files, catalog tables, versioned folders and JDBC databases."""
