"""Column expressions shared by the jobs: text, money, dates, identifiers and bands."""
