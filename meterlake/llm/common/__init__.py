"""Common utilities for corpus operators: text arrays, Python tasks, shuffles and shared files."""
