"""Column expressions shared by the operators: safe arithmetic and rule labels."""
