"""Parse, validate and deduplicate raw prices, grid points and lake storage."""
