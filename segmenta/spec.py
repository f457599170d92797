"""Feature specification: which columns form the feature vector, in which order and type.

A spec is small driver-side metadata (one entry per feature). It is read from
the ``feature_catalog`` table of a catalogue, so the same jobs work for any wide
numeric table whose catalogue lists its features.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# A catalogue is metadata: one row per feature. Refuse to pull anything larger
# to the driver, since that would mean the table is not a feature catalogue.
MAX_CATALOG_FEATURES = 10_000


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered features with their storage types, raw names, units and valid ranges.

    ``features`` are clean column names in vector order; ``raw_names`` maps a
    clean name to the name used by raw exports and edits; ``value_types`` holds
    ``bigint`` or ``double``; ``valid_range`` holds the plausible ``(min, max)``.
    """

    features: tuple[str, ...]
    value_types: dict[str, str] = field(default_factory=dict)
    raw_names: dict[str, str] = field(default_factory=dict)
    units: dict[str, str] = field(default_factory=dict)
    valid_range: dict[str, tuple[float, float]] = field(default_factory=dict)
    fill_value: float = 0.0

    @property
    def double_features(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if self.value_types.get(f, "double") == "double")

    @property
    def time_features(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if self.value_types.get(f) == "bigint")

    def position(self, feature: str) -> int:
        return self.features.index(feature)

    def raw_name(self, feature: str) -> str:
        return self.raw_names.get(feature, feature)

    @property
    def rename_map(self) -> dict[str, str]:
        """Raw name -> clean name, for exports that still carry raw names."""
        return {self.raw_name(f): f for f in self.features if self.raw_name(f) != f}

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> "FeatureSpec":
        """Read a spec from a catalogue with columns position, feature, raw_name,
        value_type, unit, min_valid and max_valid (one row per feature)."""
        rows = (catalog.select("position", "feature", "raw_name", "value_type", "unit",
                               "min_valid", "max_valid")
                .orderBy("position")
                .limit(MAX_CATALOG_FEATURES + 1)
                .collect())
        if len(rows) > MAX_CATALOG_FEATURES:
            raise ValueError(f"feature catalogue has more than {MAX_CATALOG_FEATURES} rows")
        names = tuple(r["feature"] for r in rows)
        if len(set(names)) != len(names):
            raise ValueError("feature catalogue lists a feature twice")
        return cls(
            features=names,
            value_types={r["feature"]: r["value_type"] for r in rows},
            raw_names={r["feature"]: r["raw_name"] for r in rows},
            units={r["feature"]: r["unit"] for r in rows},
            valid_range={r["feature"]: (float(r["min_valid"]), float(r["max_valid"])) for r in rows},
        )
