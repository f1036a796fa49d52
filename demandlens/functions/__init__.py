"""Column expressions shared by the operators: classification, cleaning and parsing."""
