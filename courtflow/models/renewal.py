"""Executor-side score distributions for a game modelled as an alternating renewal process.

No simulation is used. Each side's possession has a generating function in ``z`` (seconds) and ``w``
(points). A game is a geometric series in the product of the two, and the result is one of its coefficients.
The module has no intra-package imports and is pickled by value, so it need not be installed on executors.
"""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Coefficients are extracted on a contour inside the unit circle, which damps aliasing by this factor.
_DAMPING = 1e-8
_MIN_WINDOW_SIZE = 128


class ModelledGame:
    """Score model for a game lasting ``seconds``, given each side's weights by points (rows) and duration (columns).

    Each side must have a possession of positive duration. Both are equally likely to start, and only
    possessions that end before time expires are counted.
    """

    def __init__(self, home: np.ndarray, away: np.ndarray, seconds: int):
        fft_size = 2 ** (max(home.shape[1], seconds + 1) * 3 // 2).bit_length()
        radius = _DAMPING ** (1 / fft_size)
        z = radius * np.exp(-2j * np.pi * np.arange(fft_size) / fft_size)
        self._points = np.arange(len(home))
        damping = radius ** np.arange(home.shape[1])
        self._sides = [
            np.fft.fft(side / side.sum() * damping, fft_size) for side in (home, away)
        ]
        # A dot product with this vector sums a series' coefficients from 0 to ``seconds``.
        self._in_time = z**-seconds / (1 - z) / fft_size
        lengths = self._lengths = [side.sum(axis=0) for side in self._sides]
        self.expected = [
            (
                (self._points @ side * (1 + other) / 2 / (1 - lengths[0] * lengths[1]))
                @ self._in_time
            ).real
            for side, other in zip(self._sides, reversed(lengths))
        ]

    def distribution(self, away_sign: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values and probabilities of ``home_score + away_sign * away_score``."""
        mean = self.expected[0] + away_sign * self.expected[1]
        width = _MIN_WINDOW_SIZE
        while True:
            values = round(mean) - width // 2 + np.arange(width)
            probabilities = self._chances_modulo(width, away_sign)[values % width]
            # Values outside the window alias into it, which shows up as mass at the edges or a shifted mean.
            if (
                probabilities[width // 16 : -width // 16].sum() > 0.995
                and abs(probabilities @ values - mean) < 0.05
            ):
                return values, probabilities
            width *= 2

    def _chances_modulo(self, width: int, away_sign: int) -> np.ndarray:
        angles = -2j * np.pi * np.outer(np.arange(width // 2 + 1), self._points) / width
        home = np.exp(angles) @ self._sides[0]
        away = np.exp(away_sign * angles) @ self._sides[1]
        boundary_terms = (1 - self._lengths[0]) * (1 + away) + (
            1 - self._lengths[1]
        ) * (1 + home)
        return np.fft.irfft(
            boundary_terms / (1 - home * away) @ self._in_time / 2, width
        )


def probability_above(
    line: float | None, values: np.ndarray, probabilities: np.ndarray
) -> float | None:
    """Return the probability of exceeding the betting line, giving ties half weight."""
    return (
        None
        if line is None
        else float(np.clip(probabilities @ (1 + np.sign(values - line)) / 2, 0, 1))
    )
