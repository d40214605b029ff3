"""Column expressions for the text, numbers, periods and labels found in extracts."""
