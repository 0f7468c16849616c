"""Column expressions shared by batch and streaming transforms."""
