"""Column-level rules: text parsing, exact rounding and the listening model's metrics."""
