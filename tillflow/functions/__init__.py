"""Column expressions for parsing timestamps, numbers and JSON from untrusted strings."""
