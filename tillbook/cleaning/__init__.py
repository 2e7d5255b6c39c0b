"""Data cleaning: standardize spellings, deduplicate customers and quarantine invalid lines."""
