"""DataFrame-to-DataFrame operators: rules, harmonisation, records, quality checks, analytics, joins."""
