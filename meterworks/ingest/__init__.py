"""All writes to the store: cleaning and loading deliveries, applying corrections and deleting records."""
