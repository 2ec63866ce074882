"""Column expressions and payload schemas shared by the plans."""
