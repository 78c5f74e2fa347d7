"""Logged jobs that write to the warehouse. They are scheduler-agnostic and can be rerun after an interruption."""
