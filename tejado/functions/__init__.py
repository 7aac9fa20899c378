"""Column-level functions: geometry measures and predicates, text helpers."""
