"""Statistical models of bird activity. They take and return DataFrames; `jobs.models` runs and saves them."""
