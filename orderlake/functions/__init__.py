"""Column expressions for exact arithmetic, naive timestamps, strict JSON and business rules."""
