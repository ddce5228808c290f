"""Column expressions shared by the operators: text, grade, role, date and period rules."""
