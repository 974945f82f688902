"""Column expressions: cleaning, labels, overload rules, filters, projection and geometry."""
