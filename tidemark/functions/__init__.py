"""Column expressions shared by the operators: price validity, ratio formulas, exponential means."""
