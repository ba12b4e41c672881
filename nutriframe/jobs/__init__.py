"""Job entry points: one function of (spark, release_folder) per report or table."""
