"""Column expressions for timestamps, CSV text, sensor values and folder names."""
