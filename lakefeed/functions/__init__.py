"""Column expressions: payload decoding and time-derived partition values."""
