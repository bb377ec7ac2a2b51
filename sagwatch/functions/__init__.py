"""Column expressions for cell parsing, fixed-point millimetre arithmetic, monitoring rules and geometry."""
