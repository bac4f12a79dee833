"""Column expressions: strict and lenient parsing of text, whitespace stripping, exact money arithmetic."""
