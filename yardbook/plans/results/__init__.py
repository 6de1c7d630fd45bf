"""Jobs that process scraped box scores."""
