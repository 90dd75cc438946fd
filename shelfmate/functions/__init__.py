"""Column expressions, and the few array routines that run inside tasks."""
