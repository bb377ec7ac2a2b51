"""Input readers and file-based storage for tables, reports and exports."""
