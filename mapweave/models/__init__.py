"""Models that impute missing values in feature layers or summarise them: heights, categories and service hubs."""
