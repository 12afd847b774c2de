"""Plans: whole jobs over a billing store, each a function of (spark, folder)."""
