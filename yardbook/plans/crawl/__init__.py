"""Jobs that plan the crawl and audit the fetched pages."""
