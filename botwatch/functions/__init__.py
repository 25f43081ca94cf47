"""Column expressions shared by the operators: wire decoding, time, ids."""
