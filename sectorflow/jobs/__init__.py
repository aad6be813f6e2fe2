"""Jobs: one named analysis each, reading a folder of input tables."""
