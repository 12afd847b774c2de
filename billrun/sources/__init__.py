"""Sources: billing tables, the statement folder and the billing database."""
