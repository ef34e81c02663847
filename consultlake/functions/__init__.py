"""Column-level functions: body validation, lenient dates, ordered rules and text helpers."""
