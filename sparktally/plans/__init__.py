"""Jobs and reports built from the operators: word counts, ratings, delta loads, models."""
