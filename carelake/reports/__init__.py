"""Dashboard reports. Each takes the stored tables and a week and returns a lazy DataFrame."""
