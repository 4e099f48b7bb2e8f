"""Column expressions for parsing, trip features, hashing, exact rounding and report metrics."""
