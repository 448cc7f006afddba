"""Column-level building blocks: keyed hashing, label rules, vector maths, ranks."""
