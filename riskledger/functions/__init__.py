"""Column expressions shared by the readers, the state and the reports."""
