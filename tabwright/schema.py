"""Table schemas and column roles for user classification."""

from dataclasses import dataclass

_RESERVED_COLUMNS = set(
    "reason part bucket side fold label features status raw_score probability prediction".split()
)


@dataclass(frozen=True)
class ColumnRoles:
    """Names of a dataset's key, label and feature columns."""

    key: str
    label: str
    features: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown_cols := set(self.categorical) - set(self.features):
            raise ValueError(
                f"The categorical columns {sorted(unknown_cols)} are not features."
            )
        if conflicts := _RESERVED_COLUMNS & (
            {self.key, *self.features} | {self.label} - {"label"}
        ):
            raise ValueError(
                f"Rename {sorted(conflicts)}: the operators add columns of these names."
            )

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in self.categorical)


KEY = "user_id"
LABEL = "label"
BASE_FEATURES = tuple(f"feature_{number}" for number in range(1, 9))
EXTRA_FEATURES = ("feature_9", "feature_10")
USER_ROLES = ColumnRoles(
    KEY, LABEL, BASE_FEATURES + EXTRA_FEATURES, categorical=("feature_2",)
)

# Expected values for the low-cardinality columns.
EXPECTED_VALUES = {
    LABEL: (0, 1),
    "feature_2": ("A", "B", "C"),
    "feature_6": (1, 2, 3, 4),
}

_BASE_COLUMNS = (
    "feature_1 double, feature_2 string, feature_3 double, feature_4 double, "
    "feature_5 double, feature_6 bigint, feature_7 double, feature_8 double"
)
_FEATURE_COLUMNS = f"{_BASE_COLUMNS}, feature_9 double, feature_10 double"
_LINE_COLUMNS = "file_name string, line_no bigint, line_text string"

JSON_RECORD_SCHEMA = f"user_id string, {_BASE_COLUMNS}"

# Timestamps are stored as timestamp_ntz in UTC, so results don't depend on the session time zone.
TABLES = {
    "json_lines": _LINE_COLUMNS,
    "marker_lines": _LINE_COLUMNS,
    "label_lines": _LINE_COLUMNS,
    "base_features": f"{JSON_RECORD_SCHEMA}, loaded_at timestamp_ntz",
    "extra_features": (
        "user_id string, feature_9 string, feature_10 string, loaded_at timestamp_ntz"
    ),
    "user_labels": "user_id string, label string, loaded_at timestamp_ntz",
    "labelled_samples": f"sample_id bigint, user_id string, label int, {_FEATURE_COLUMNS}",
    "new_samples": (
        f"request_id bigint, user_id string, {_FEATURE_COLUMNS}, "
        "observed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "past_scores": (
        "user_id string, model_name string, feature_2 string, label int, "
        "raw_score double, probability double, scored_at timestamp_ntz"
    ),
}

# Maps each source name to its table, in merge order.
SOURCE_TABLES = {
    "base": "base_features",
    "extra": "extra_features",
    "labels": "user_labels",
}
