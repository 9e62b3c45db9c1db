"""Column expressions: measures, time slots, grid projection and text helpers."""
