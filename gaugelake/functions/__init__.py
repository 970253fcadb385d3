"""Column expressions. All are built-ins, so they serve tables and streams alike."""
