"""Column expressions: the five masks, text dates, never-failing casts, term normalisation, the type ladder."""
