"""Column expressions: text cleaning, missing-value tests and the mixed-format date parser."""
