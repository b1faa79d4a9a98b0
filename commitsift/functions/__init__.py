"""Column expressions for dates, URLs, text, CSV, source code and patterns."""
