"""Jobs that extract, validate and publish tables from stored pages."""
