"""Reusable DataFrame operators: cleaning, validation, joins and facts,
ranking, sampling, market baskets and sketches."""
