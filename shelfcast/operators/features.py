"""Per-series lag and rolling features, and forward-looking labels.

Offsets count rows, not months; ``shelfcast.operators.completion`` makes the two equivalent. The panel
is shuffled and sorted once, regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from shelfcast.functions import rolling
from shelfcast.functions.calendar import calendar_inputs, season
from shelfcast.functions.columns import column
from shelfcast.functions.numeric import clamp
from shelfcast.operators.groups import POSITION, Groups
from shelfcast.operators.panel import Panel
from shelfcast.operators.profile import PROFILE_COLUMNS, with_series_profile
from shelfcast.settings import FeatureSettings
from shelfcast.sources.scratch import checkpoint

# Internal columns of a feature table. Spark prunes them from plans that do not read them.
IS_LAST = "_is_last"
SOLD_BEFORE = "_sold_before"

_ROLLING_FUNCTIONS = {"mean": rolling.mean_of, "std": rolling.std_of}


def label_name(horizon: int) -> str:
    """Return the name of the label column, which holds the target ``horizon`` rows ahead."""
    return f"y_h{horizon}"


def label_date_name(horizon: int) -> str:
    """Return the name of the column that holds the date ``horizon`` rows ahead."""
    return f"_date_h{horizon}"


@dataclass(frozen=True)
class FeatureTable:
    """Rows of a panel with their derived columns, and the names of the model's inputs and labels."""

    panel: Panel
    rows: DataFrame
    families: dict[str, list[str]]
    """The inputs by origin: covariates, calendar, history, intermittence, price, discount and profile."""
    labels: list[str]
    warm_up: int
    """How many earlier rows a row needs for all its inputs to exist."""
    prerequisites: list[str]
    """Columns that are all non-null exactly if the inputs are. Filtering on them computes no statistic."""

    @property
    def inputs(self) -> list[str]:
        """All input column names, in the order the model expects."""
        return self.inputs_of(*self.families)

    def inputs_of(self, *families: str) -> list[str]:
        """Return the input column names of the given feature families, skipping disabled ones."""
        return [name for family in families for name in self.families.get(family, ())]

    def select(self, *names: str) -> DataFrame:
        """Select the row identifiers and the named columns."""
        return self.rows.select(*self.panel.ids, *map(column, names))

    def checkpointed(self) -> FeatureTable:
        """Return a checkpointed copy, so that multiple consumers do not recompute the table."""
        return replace(self, rows=checkpoint(self.rows))


class _LagRegistry:
    """Tracks the lags requested for one source column and builds their window expressions."""

    def __init__(self, label: str, source: str) -> None:
        self.label = label
        self.source = source
        self.names: dict[int, str] = {}
        self.needed: set[int] = set()

    def back(self, offset: int, *, optional: bool = False) -> str:
        """Register a lag and return its column name. Set ``optional`` if the feature tolerates a null lag."""
        if not optional:
            self.needed.add(offset)
        return self.names.setdefault(offset, f"_{self.label}_back_{offset}")

    def last(self, size: int) -> list[str]:
        return [self.back(offset) for offset in range(1, size + 1)]

    def lags(self, window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(self.source, offset).over(window)
            for offset, name in self.names.items()
        }


def _lag_rolling_features(
    volume: _LagRegistry, settings: FeatureSettings
) -> dict[str, Column]:
    inputs = {f"lag_{offset}": F.col(volume.back(offset)) for offset in settings.lags}
    for size in settings.rolling_windows:
        inputs |= {
            f"roll_{stat}_{size}": _ROLLING_FUNCTIONS[stat](volume.last(size))
            for stat in settings.rolling_stats
        }
    return inputs


def _intermittence_features(
    volume: _LagRegistry, settings: FeatureSettings
) -> dict[str, Column]:
    prev_volume = F.col(volume.back(1))
    # _last_sale is null if the sale falls outside the window, in which case least() returns the cap.
    rows_since_sale = F.least(
        F.col(POSITION) - F.col("_last_sale") - 1, F.lit(settings.recency_cap)
    )
    zeros_window = settings.zeros_window
    nonzero_window = settings.nonzero_window
    return {
        **({} if 1 in settings.lags else {"lag_1": prev_volume}),
        "is_zero_lag1": F.when(prev_volume != 0, 0).otherwise(1),
        f"zeros_last_{zeros_window}": rolling.count_zeros(volume.last(zeros_window)),
        f"nonzero_rate_{nonzero_window}": rolling.positive_fraction(
            volume.last(nonzero_window)
        ),
        "time_since_last_sale": F.when(
            prev_volume.isNotNull() & F.col(SOLD_BEFORE), rows_since_sale.cast("int")
        ),
    }


def _price_features(
    price: _LagRegistry, settings: FeatureSettings
) -> dict[str, Column]:
    means = {
        f"price_roll_mean_{n}": rolling.mean_of(price.last(n))
        for n in settings.price_windows
    }
    return {"price_lag1": F.col(price.back(1)), **means}


def _discount_features(
    discount: _LagRegistry, settings: FeatureSettings
) -> dict[str, Column]:
    means = {
        f"discount_roll_mean_{n}": rolling.mean_of(discount.last(n))
        for n in settings.discount_windows
    }
    return {
        "has_discount_lag1": F.when(
            F.col(discount.back(1, optional=True)) > 0, 1
        ).otherwise(0),
        **means,
    }


def covariates(panel: Panel) -> list[str]:
    """Return the columns passed to the model unchanged. Raise if any is neither numeric nor boolean."""
    names = [name for name in panel.measures if name != panel.roles.target]
    schema = panel.rows.schema
    unsupported = [
        name
        for name in names
        if not isinstance(schema[name].dataType, (NumericType, BooleanType))
    ]
    if unsupported:
        raise ValueError(
            f"covariates must be numeric; drop or encode: {', '.join(unsupported)}"
        )
    return names


def build_features(
    panel: Panel,
    settings: FeatureSettings = FeatureSettings(),
    *,
    horizons: Sequence[int] = (),
    train_end: date | None = None,
    profile: DataFrame | None = None,
    base_year: int | None = None,
) -> FeatureTable:
    """Build the features enabled in ``settings``, and one label per horizon.

    For training, pass ``train_end`` to fit the series profile on the rows up to that date. For
    scoring, pass the stored ``profile`` and ``base_year``. Price and discount features are skipped
    if the panel lacks their source column.
    """
    roles = panel.roles
    volume = _LagRegistry("volume", roles.target)
    price = _LagRegistry("price", roles.price)
    discount = _LagRegistry("discount", roles.discount)
    lag_registries = [
        registry
        for registry in (volume, price, discount)
        if registry.source in panel.measures
    ]
    cleaned = {
        registry.source: F.col(registry.source).cast("double")
        for registry in lag_registries
    }

    derived = {}
    if settings.use_calendar:
        derived["calendar"] = calendar_inputs(
            panel.day, panel.base_year if base_year is None else base_year
        )
    derived["history"] = _lag_rolling_features(volume, settings)
    if settings.use_intermittence:
        derived["intermittence"] = _intermittence_features(volume, settings)
    if settings.use_price and price in lag_registries:
        derived["price"] = _price_features(price, settings)
    if settings.use_discount and discount in lag_registries:
        cleaned[roles.discount] = clamp(
            cleaned[roles.discount], *settings.discount_bounds
        )
        derived["discount"] = _discount_features(discount, settings)

    warm_up = max(
        (offset for registry in lag_registries for offset in registry.needed), default=0
    )
    bounds = {
        "before": max(warm_up, settings.recency_cap, 1),
        "after": max(horizons, default=1),
    }

    def add_series_columns(rows: DataFrame, series: Groups) -> DataFrame:
        rows = series.running_totals(rows, panel.order, {"_sales": _is_sale(panel)})
        if settings.use_profile and profile is None:
            rows = with_series_profile(panel, rows, series, train_end)
        rows = series.windowed(
            rows,
            panel.order,
            partial(_window_columns, panel, lag_registries, horizons),
            **bounds,
        )
        if settings.use_profile and profile is not None:
            rows = series.attach(rows, profile)
        return rows

    expressions = {
        name: value for family in derived.values() for name, value in family.items()
    }
    families = {
        "covariates": covariates(panel),
        **{name: list(family) for name, family in derived.items()},
        "profile": list(PROFILE_COLUMNS) if settings.use_profile else [],
    }
    required_lags = [
        registry.names[offset]
        for registry in lag_registries
        for offset in sorted(registry.needed)
    ]
    recency = ["time_since_last_sale"] if settings.use_intermittence else []
    table = FeatureTable(
        panel,
        rows=panel.series.apply(
            panel.rows.withColumns(cleaned), add_series_columns
        ).withColumns(expressions),
        families=families,
        labels=[label_name(horizon) for horizon in horizons],
        warm_up=warm_up,
        prerequisites=[
            *families["covariates"],
            *required_lags,
            *recency,
            *families["profile"],
        ],
    )
    _require_unique_names([*table.inputs, *table.labels])
    return table


def _is_sale(panel: Panel) -> Column:
    return F.when(panel.target > 0, 1).otherwise(0)


def _window_columns(
    panel: Panel, pasts: list[_LagRegistry], horizons: Sequence[int], window: WindowSpec
) -> dict[str, Column]:
    """Build the per-series window expressions for lags, labels and internal columns."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        "_last_sale": F.max(F.when(panel.target > 0, F.col(POSITION))).over(
            preceding_window
        ),
        SOLD_BEFORE: F.col("_sales") > _is_sale(panel),
        IS_LAST: F.lead(POSITION).over(window).isNull(),
    }
    for registry in pasts:
        columns |= registry.lags(window)
    for horizon in horizons:
        columns[label_name(horizon)] = F.lead(panel.target, horizon).over(window)
        columns[label_date_name(horizon)] = F.lead(panel.day, horizon).over(window)
    return columns


def _require_unique_names(names: list[str]) -> None:
    """Reject duplicate names, which would leak a label into the inputs or overwrite a covariate with a feature."""
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"model inputs and labels must not share names: {', '.join(duplicates)}"
        )


def labels_aligned(date_col: Column, horizons: Sequence[int]) -> Column:
    """Return a predicate that checks each label is dated exactly its horizon in months after ``date_col``."""
    label_dates = F.array(*[label_date_name(horizon) for horizon in horizons])
    return label_dates == F.array(
        *[F.add_months(date_col, horizon) for horizon in horizons]
    )


def calendar_features(panel: Panel) -> DataFrame:
    """Compute date parts, the model's calendar inputs and the season for every row, without a shuffle."""
    columns = {
        "year": F.year(panel.day),
        "month": F.month(panel.day),
        "season": season(panel.day),
    }
    return panel.rows.withColumns(
        columns | calendar_inputs(panel.day, panel.base_year)
    ).select(
        *panel.ids,
        "year",
        "month",
        "quarter",
        "month_sin",
        "month_cos",
        "time_idx",
        "season",
    )
