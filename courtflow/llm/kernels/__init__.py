"""Numpy and Arrow routines that tasks apply to one bounded batch of rows."""
