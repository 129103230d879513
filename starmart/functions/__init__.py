"""Column expressions: lenient conversions and label-entry parsing."""
