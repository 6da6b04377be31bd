"""Column roles and settings for features, splits and models."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

TARGET_TRANSFORMS = ("log1p", "none")
ROLLING_STATS = ("mean", "std")
LOSSES = ("squared", "absolute")


def _require_choice(setting: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}; got {value!r}"
        )


def _require_at_least(setting: str, values: Iterable[int], minimum: int) -> None:
    if any(value < minimum for value in values):
        raise ValueError(f"{setting} must be at least {minimum}")


@dataclass(frozen=True)
class Roles:
    """Mapping from logical roles to panel column names.

    Only the key, date and target columns are required. ``arrival`` is a unique sequence number that orders
    duplicate rows for a month; a panel without that column must have one row per series and month.
    """

    keys: tuple[str, ...] = ("agency", "sku")
    date: str = "date"
    target: str = "volume"
    arrival: str = "row_id"
    price: str = "price_actual"
    list_price: str = "price_regular"
    discount: str = "discount_in_percent"

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a panel needs at least one series key")

    @property
    def store(self) -> str:
        return self.keys[0]

    @property
    def product(self) -> str:
        return self.keys[-1]

    @property
    def cell(self) -> list[str]:
        """The composite key that identifies one month of one series."""
        return [*self.keys, self.date]

    @property
    def required(self) -> list[str]:
        return [*self.cell, self.target]


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings. Lags and windows are measured in rows; lag 0 is the current row's target."""

    lags: tuple[int, ...] = (1, 2, 3, 4, 6, 12)
    rolling_windows: tuple[int, ...] = (3, 6, 12)
    rolling_stats: tuple[str, ...] = ROLLING_STATS
    zeros_window: int = 3
    nonzero_window: int = 12
    recency_cap: int = 24
    price_windows: tuple[int, ...] = (3,)
    discount_windows: tuple[int, ...] = (3,)
    discount_bounds: tuple[float, float] = (0.0, 100.0)
    use_calendar: bool = True
    use_intermittence: bool = True
    use_price: bool = True
    use_discount: bool = True
    use_profile: bool = True

    def __post_init__(self) -> None:
        windows = (*self.rolling_windows, *self.price_windows, *self.discount_windows)
        _require_at_least(
            "windows", (*windows, self.zeros_window, self.nonzero_window), 1
        )
        _require_at_least("lags and recency_cap", (*self.lags, self.recency_cap), 0)
        for stat in self.rolling_stats:
            _require_choice("rolling_stats", stat, ROLLING_STATS)


@dataclass(frozen=True)
class BoosterSettings:
    """Hyperparameters for a gradient-boosted tree model.

    Setting ``min_gain`` enables early stopping: validation WAPE is evaluated every ``check_every`` trees. Training
    stops once the relative improvement over the previous evaluation is at most ``min_gain``, or ``trees`` is reached.
    """

    trees: int = 2000
    learning_rate: float = 0.03
    leaves: int = 63
    column_fraction: float = 0.8
    row_fraction: float = 1.0
    min_leaf_rows: int = 20
    bins: int = 255
    loss: str = "squared"
    seed: int = 42
    min_gain: float | None = None
    check_every: int = 1

    def __post_init__(self) -> None:
        _require_choice("loss", self.loss, LOSSES)
        _require_at_least("trees and check_every", [self.trees, self.check_every], 1)
        _require_at_least("leaves and bins", [self.leaves, self.bins], 2)

    @property
    def depth(self) -> int:
        """The minimum depth at which a tree grown level-wise can have ``leaves`` leaves."""
        return math.ceil(math.log2(self.leaves))


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for a training run. Split sizes are measured in distinct dates."""

    horizons: tuple[int, ...] = (1, 2, 3, 4)
    target_transform: str = "log1p"
    val_size: int = 0
    test_size: int = 4
    features: FeatureSettings = FeatureSettings()
    booster: BoosterSettings = BoosterSettings()

    def __post_init__(self) -> None:
        _require_choice("target_transform", self.target_transform, TARGET_TRANSFORMS)
        _require_at_least("horizons", self.horizons, 1)
        if not self.horizons or len(set(self.horizons)) < len(self.horizons):
            raise ValueError("horizons must be given, each of them once")


def make_training_settings(booster: BoosterSettings) -> TrainingSettings:
    """Return the default training settings, with four validation dates if the booster uses early stopping."""
    return TrainingSettings(
        booster=booster, val_size=0 if booster.min_gain is None else 4
    )


# Only lags and rolling statistics of the target.
HISTORY_ONLY = FeatureSettings(
    use_calendar=False,
    use_intermittence=False,
    use_price=False,
    use_discount=False,
    use_profile=False,
)

# For experiments and reports. Each tree level costs a pass over the training data, so use a few deep trees:
# only as many as still reduce the validation error. Large leaves and aggressive column subsampling keep the high
# learning rate from producing extreme forecasts.
QUICK_BOOSTER = BoosterSettings(
    trees=12,
    learning_rate=0.5,
    leaves=127,
    column_fraction=0.33,
    min_leaf_rows=100,
    bins=64,
)
QUICK_TRAINING = TrainingSettings(booster=QUICK_BOOSTER)

# For production: the default settings, stopping once ten more trees reduce the validation error by 0.1% or less.
EARLY_STOPPED_BOOSTER = BoosterSettings(min_gain=0.001, check_every=10)
