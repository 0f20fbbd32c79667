"""Load plans: batch jobs that load raw records into the fact table and maintain its derived tables."""
