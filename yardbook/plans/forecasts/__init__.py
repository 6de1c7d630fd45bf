"""Jobs that combine the sites' projections and score them against results."""
