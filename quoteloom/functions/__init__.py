"""Column expressions for strict JSON parsing, UTC dates and times, and safe arithmetic."""
