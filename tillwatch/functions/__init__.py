"""Column expressions: dates, times, zones, strict number parsing, wrap-around arithmetic."""
