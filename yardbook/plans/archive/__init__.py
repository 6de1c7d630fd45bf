"""Jobs that import archived CSV files from past weekly runs into tables."""
