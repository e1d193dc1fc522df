"""Column expressions shared by the operators: time, rounding, labels and geometry."""
