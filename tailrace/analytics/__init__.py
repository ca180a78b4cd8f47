"""Market analytics on cleaned prices, grid points and lake storage."""
