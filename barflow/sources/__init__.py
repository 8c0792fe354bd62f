"""Table schemas, plus readers and writers for CSV files, stored tables and saved models."""
