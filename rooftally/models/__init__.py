"""Statistical price and market models fitted on the star schema."""
