"""Generic DataFrame operators: flatten, nest, rank, aggregate, join, stage."""
