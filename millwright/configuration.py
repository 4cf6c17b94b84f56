"""Source, destination, Spark and job configuration, loaded from a TOML file::

    [source]
    url = "jdbc:postgresql://erp.example.com/maintenance"
    properties = { user = "etl", password = "${SOURCE_PASSWORD}" }
    table_names = { order_history = "reporting.order_history" }

    [destination]
    path = "/data/warehouse"

    [spark]
    "spark.sql.shuffle.partitions" = 2000

    [jobs.database_consistent_extract]
    view = "purchases"

A location specifies either the ``path`` of a Parquet directory or the fields of a :class:`Database`. Each job section
holds that job's parameters. ``${NAME}`` in a string value expands to an environment variable, so passwords need not be
stored in the file.
"""

from __future__ import annotations

import os
import re
import tomllib
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from millwright.sources.database import Database
from millwright.sources.store import Location

Section = dict[str, Any]

_DATABASE_FIELDS = {db_field.name for db_field in fields(Database)} - {"spark"}


class ConfigurationError(ValueError):
    """Raised when the configuration is invalid or incomplete."""


@dataclass(frozen=True)
class Configuration:
    """The sections of a configuration file. Omitted sections default to empty."""

    source: Section = field(default_factory=dict, repr=False)
    destination: Section = field(default_factory=dict, repr=False)
    spark: Section = field(default_factory=dict)
    jobs: dict[str, Section] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, section in (
            ("source", self.source),
            ("destination", self.destination),
        ):
            is_database = "url" in section and set(section) <= _DATABASE_FIELDS
            if section and not is_database and set(section) != {"path"}:
                raise ConfigurationError(
                    f"[{name}] takes either a path, or a url with {sorted(_DATABASE_FIELDS)}"
                )


def load_configuration(path: str) -> Configuration:
    """Load and validate a configuration file."""
    try:
        return Configuration(
            **_expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        )
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise ConfigurationError(f"{path}: {error}") from error


def locate(spark: SparkSession, section: Section) -> Location:
    """Resolve a ``source`` or ``destination`` section to a directory path or a database."""
    return section["path"] if "path" in section else Database(spark, **section)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    except KeyError as missing_var:
        raise ConfigurationError(
            f"the environment variable {missing_var} is not set"
        ) from None
