"""End-to-end batch jobs. Each takes paths and options, and is safe to rerun."""
