"""Column expressions: start-time parsing, clocks, availability and JSON typing."""
