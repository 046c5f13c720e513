"""Column expressions shared by the analyses: flags, ratios, durations and safe parsing."""
