"""DataFrame operators: dedup, bars, joins, features and integrity checks."""
