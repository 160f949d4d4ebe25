"""Column expressions: strict JSON typing, encoding and text normalisation."""
