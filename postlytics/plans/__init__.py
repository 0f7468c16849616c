"""Jobs over a data folder: each reads the tables it needs, runs the
operators and, where the job keeps its output, writes it under the shared
checkpoint folder and returns it read back."""
