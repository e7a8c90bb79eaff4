"""Column expressions: cleaning, strict typing, amounts and reconciliation."""
