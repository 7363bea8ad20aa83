"""Job configuration: sources, sinks and alert thresholds."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from haulwatch import schemas

SINKS = (
    "vehicle_alerts",
    "enriched_alerts",
    schemas.LOCATION_TOPIC,
    schemas.ENRICHED_ALERT_TOPIC,
)
MIN_VALUES = {
    "position_lateness_ms": 0,
    "alert_lateness_ms": 0,
    "arrival_lateness_ms": 0,
    "cache_rows": 0,
    "cache_ttl_s": 1,
    "snapshot_ranges": 1,
}


@dataclass(frozen=True)
class AlertLimits:
    """Alert thresholds. A measurement triggers an alert when it strictly exceeds its threshold."""

    speed_kmh: float = 120
    engine_temperature: int = 210
    average_rpm: int = 7500


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source or sink: files, a JDBC table, Kafka topics or a search cluster.

    Attributes:
        format: Spark data source format.
        path: Data location, for formats that use one.
        options: Connector options, including security options, passed through unchanged.
        secrets: Mapping of option names to environment variable names, which keeps passwords
            out of code and settings files.
        topic_dump: Whether the files contain raw Kafka records rather than typed rows.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)
    topic_dump: bool = False

    @property
    def holds_records(self) -> bool:
        """Whether rows are raw Kafka records that need decoding."""
        return self.topic_dump or self.format == "kafka"

    def spark_options(self) -> dict[str, str]:
        """Return the connector options with secrets resolved from the environment."""
        missing = sorted(set(self.secrets.values()) - os.environ.keys())
        if missing:
            raise ValueError(f"environment variables are not set: {', '.join(missing)}")
        secrets = {
            option: os.environ[env_var] for option, env_var in self.secrets.items()
        }
        return {**self.options, **secrets}


@dataclass(frozen=True)
class Settings:
    """Job configuration, separate from the Spark session.

    Attributes:
        data_dir: Folder with one ``<table>.parquet`` file or folder per input table.
        sources: Source overrides for input tables, keyed by table name.
        output_dir: Root output folder. Each job writes its tables to its own subfolder, and later
            runs resume from them. If unset, each run uses a new scratch folder.
        sinks: External systems that also receive results, keyed by a name in ``SINKS``.
        limits: Alert thresholds.
        consumer: Name under which streams checkpoint their progress. A new name reprocesses the
            inputs from the beginning.
        trigger_interval: Micro-batch interval, such as ``"30 seconds"``, for a stream that runs
            until stopped. If unset, the stream processes all available data and returns.
        position_lateness_ms: Allowed lateness for fixes in the live speed stream.
        alert_lateness_ms: Allowed lateness for alerts in the windowed counts.
        arrival_lateness_ms: Allowed arrival-time lag between partitions of a source.
        cache_rows: Maximum number of rows in the dimension cache.
        cache_ttl_s: Time to live of a row in the dimension cache.
        snapshot_ranges: Number of id ranges used to partition a dimension snapshot read.
        alert_schema_id: Schema registry id written to alert message frames.
        enriched_schema_id: Schema registry id written to enriched alert message frames.
    """

    data_dir: str | None = None
    sources: Mapping[str, Endpoint] = field(default_factory=dict)
    output_dir: str | None = None
    sinks: Mapping[str, Endpoint] = field(default_factory=dict)
    limits: AlertLimits = AlertLimits()
    consumer: str = "main"
    trigger_interval: str | None = None
    position_lateness_ms: int = 1_000
    alert_lateness_ms: int = 5_000
    arrival_lateness_ms: int = 86_400_000
    cache_rows: int = 200
    cache_ttl_s: int = 600
    snapshot_ranges: int = 5
    alert_schema_id: int = 27
    enriched_schema_id: int = 28

    def __post_init__(self) -> None:
        for section, allowed in (("sources", schemas.INPUT_SCHEMAS), ("sinks", SINKS)):
            if unknown := sorted(getattr(self, section).keys() - allowed):
                raise ValueError(f"unknown {section}: {', '.join(unknown)}")
        for name, min_value in MIN_VALUES.items():
            if getattr(self, name) < min_value:
                raise ValueError(f"{name} must be at least {min_value}")

    @classmethod
    def of(cls, settings: "Settings | str") -> "Settings":
        """Return existing settings unchanged, or build them from a data folder path."""
        return (
            settings if isinstance(settings, cls) else cls(data_dir=os.fspath(settings))
        )

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match this class's attributes."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        for section in ("sources", "sinks"):
            config[section] = {
                name: Endpoint(**kwargs)
                for name, kwargs in config.get(section, {}).items()
            }
        config["limits"] = AlertLimits(**config.get("limits", {}))
        return cls(**config)

    def source(self, table: str) -> Endpoint:
        """Return the source endpoint for an input table."""
        if table in self.sources:
            return self.sources[table]
        if self.data_dir is None:
            raise ValueError(f"no source for {table}: set data_dir or sources.{table}")
        return Endpoint(path=f"{self.data_dir.rstrip('/')}/{table}.parquet")
