"""Batch jobs that combine the operators with the warehouse and write their results."""
