"""Test helpers: synthetic input builders, pure-Python reference implementations, and result comparisons."""
