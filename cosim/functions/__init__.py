"""Column expressions shared by readers, validators and operators."""
