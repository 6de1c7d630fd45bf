"""Test helpers: result comparison, input builders and brute-force reference implementations."""
