"""Models fitted to windows of accelerometer readings."""
