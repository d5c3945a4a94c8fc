"""Column expressions: exact arithmetic, dates, identifiers, strict JSON and geodesy."""
