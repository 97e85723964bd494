"""Load the refresh configuration from a TOML file. Omitted settings keep their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path
from typing import get_args

from touchline.functions.football import Labels
from touchline.operators.history import HistoryPolicy, VersionColumns
from touchline.operators.quality import Rule
from touchline.plans.refresh import RefreshConfig
from touchline.sources.schemas import SOURCE_TABLES, SourceTable

RULE_TYPES = {rule_cls.check_type: rule_cls for rule_cls in get_args(Rule)}


def _lists_to_tuples(settings: Mapping) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }


def _parse_source_tables(section: Mapping) -> dict[str, SourceTable]:
    """Apply overrides to the default source tables, merging column types and adding any new tables."""
    tables = dict(SOURCE_TABLES)
    for name, settings in section.items():
        base_table = tables.get(name, SourceTable())
        types = {**base_table.types, **settings.get("types", {})}
        tables[name] = replace(
            base_table, **{**_lists_to_tuples(settings), "types": types}
        )
    return tables


def _parse_rule(settings: Mapping) -> Rule:
    kwargs = _lists_to_tuples(settings)
    check_type = kwargs.pop("check", None)
    if check_type not in RULE_TYPES:
        raise ValueError(
            f"A rule's check is one of {', '.join(RULE_TYPES)}, not {check_type!r}"
        )
    return RULE_TYPES[check_type](**kwargs)


def _parse_history_policy(settings: Mapping) -> HistoryPolicy:
    return HistoryPolicy(
        **{
            **_lists_to_tuples(settings),
            "columns": VersionColumns(**settings.get("columns", {})),
        }
    )


_SECTION_PARSERS = {
    "tables": _parse_source_tables,
    "rules": lambda section: tuple(map(_parse_rule, section)),
    "labels": lambda section: Labels(**section),
    "histories": lambda section: {
        name: _parse_history_policy(settings) for name, settings in section.items()
    },
}


def load_config(path: str) -> RefreshConfig:
    """Load a TOML config file, raising ``ValueError`` if a setting is unknown or a required one is missing."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        sections = {
            name: parse(settings[name])
            for name, parse in _SECTION_PARSERS.items()
            if name in settings
        }
        return RefreshConfig(**(settings | sections))
    except TypeError as error:
        raise ValueError(f"Invalid settings in {path}: {error}") from error
