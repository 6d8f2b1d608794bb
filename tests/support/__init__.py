"""Test helpers: synthetic data, brute-force reference implementations of the model fits, and result comparisons."""
