"""Ratings and predictive models fitted on games and outcome events."""
