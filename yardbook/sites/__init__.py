"""Page structure definitions and validation rules for each site."""
