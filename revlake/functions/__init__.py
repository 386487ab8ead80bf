"""Column expressions: JSON payloads, time, text, URLs and vectors."""
