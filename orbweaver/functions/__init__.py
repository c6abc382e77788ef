"""Column expressions: vector math, text, arrays, nested JSON, hashing."""
