"""Command-line interface: ``python -m sagwatch COMMAND FOLDER ...``."""
