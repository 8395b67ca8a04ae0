"""Column expressions shared by loads, checks and reports."""
