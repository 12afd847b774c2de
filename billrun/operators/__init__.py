"""DataFrame -> DataFrame operators of a billing-statement run."""
