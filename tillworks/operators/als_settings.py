"""Hyperparameters for the alternating least squares (ALS) recommender."""

from dataclasses import dataclass


@dataclass(frozen=True)
class AlsSettings:
    """Settings for non-negative ALS, with each vector's regularisation scaled by its rating count.

    With ``implicit`` feedback, a purchase has confidence ``1 + confidence * rating``.
    ``blocks`` sets the parallelism; by default it is derived from the number of ratings.
    """

    rank: int = 20
    iterations: int = 10
    regularisation: float = 0.01
    implicit: bool = False
    confidence: float = 0.01
    seed: int = 42
    blocks: int | None = None

    def __post_init__(self) -> None:
        for name in ("rank", "iterations", "regularisation", "confidence"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")


DEFAULT_ALS_SETTINGS = AlsSettings()
IMPLICIT_ALS_SETTINGS = AlsSettings(implicit=True)
SEARCH_GRID = tuple(
    AlsSettings(rank=rank, regularisation=regularisation)
    for rank in (10, 20)
    for regularisation in (0.01, 0.1, 1.0)
)
