"""Column expressions shared by the jobs: rates, rounding, periods and bands."""
