"""Column expressions: date parts, fiscal rules, safe ratios, lenient numbers."""
