"""Parameters of the forecasting application, with the production defaults."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Columns that identify one monthly series in the application.
SERIES_KEYS = ("IdCompany", "IdProduct_Unique", "IdBranchCompany", "IdWarehouse")
# Columns that identify one series in the exploratory (id-only) workflow.
ID_SERIES_KEYS = ("IdCompany", "IdProduct", "IdBranchCompany", "IdWarehouse")

# The thirteen model inputs, in the order the model sees them.
FEATURES = (
    "Month", "Year",
    "IdCompany_te", "IdProduct_Unique_te", "IdBranchCompany_te", "IdWarehouse_te",
    "lag_1", "lag_3", "lag_6",
    "roll_3", "roll_6", "roll_12",
    "UnitPrice_log",
)
ID_FEATURES = (
    "Month", "Year",
    "IdCompany_te", "IdProduct_te", "IdBranchCompany_te", "IdWarehouse_te",
    "lag_1", "lag_3", "lag_6",
    "roll_3", "roll_6", "roll_12",
    "UnitPrice_log",
)
TARGET = "Quantity_log"
UNNAMED_PRODUCT = "SIN NOMBRE"


@dataclass(frozen=True)
class ExtractConfig:
    """Which sale lines feed the monthly series.

    A predicate set to ``None`` is not applied.
    """

    company: int | None = 150
    status: int | None = 19
    since: str | None = "2023-01-01"
    min_price: float | None = 1.0
    min_months: int = 6
    # "raw": group on the name as typed (case-insensitive, trailing spaces
    # ignored) and emit the cleaned name; "clean": group on the cleaned name.
    name_grouping: str = "raw"

    def with_(self, **kw) -> "ExtractConfig":
        return replace(self, **kw)


@dataclass(frozen=True)
class FeatureConfig:
    """Series definition and the lag and rolling-mean windows."""

    keys: tuple[str, ...] = SERIES_KEYS
    lags: tuple[int, ...] = (1, 3, 6)
    windows: tuple[int, ...] = (3, 6, 12)
    # Columns that order rows inside a series after the date.
    tie_break: tuple[str, ...] = ("Quantity", "UnitPrice")


@dataclass(frozen=True)
class ForecastConfig:
    """Training, encoding, horizon and quality-gate settings."""

    split_date: str = "2025-01-01"
    smoothing: float = 15.0
    encoded: tuple[str, ...] = SERIES_KEYS
    features: tuple[str, ...] = FEATURES
    target: str = TARGET
    recency_months: int = 4
    n_folds: int = 5
    scoring: str = "mae"          # "mae" (lower is better) or "r2" (higher is better)
    seed: int = 42
    min_r2: float = 0.40
    max_r2_gap: float = 0.15
    features_cfg: FeatureConfig = field(default_factory=FeatureConfig)

    def with_(self, **kw) -> "ForecastConfig":
        return replace(self, **kw)


DEFAULT_EXTRACT = ExtractConfig()
DEFAULT_FEATURES = FeatureConfig()
DEFAULT_FORECAST = ForecastConfig()

# The exploratory workflow: id-only series, three folds, R² scoring.
ID_FEATURE_CONFIG = FeatureConfig(keys=ID_SERIES_KEYS, tie_break=("Quantity", "UnitPrice"))
NOTEBOOK_FORECAST = ForecastConfig(
    encoded=ID_SERIES_KEYS,
    features=ID_FEATURES,
    n_folds=3,
    scoring="r2",
    features_cfg=ID_FEATURE_CONFIG,
)
