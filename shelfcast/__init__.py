"""Monthly demand forecasting for large store and product panels on Apache Spark."""

from shelfcast.operators.panel import Panel
from shelfcast.session import build_session
from shelfcast.settings import BoosterSettings, FeatureSettings, Roles, TrainingSettings

__all__ = [
    "BoosterSettings",
    "FeatureSettings",
    "Panel",
    "Roles",
    "TrainingSettings",
    "build_session",
]
