"""Farm rules from the places where they are kept: a YAML file that operators edit, or a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.farms import FarmRule, load_rules
from gaugeflow.schemas import FARM_RULE_SCHEMA
from gaugeflow.sources.files import exists, read_bytes
from gaugeflow.sources.tables import read_farm_rules, table_path

log = logging.getLogger(__name__)


def read_rules_file(spark: SparkSession, path: str) -> list[FarmRule]:
    """The rules of a YAML file, in the order of the file.

    The file is a mapping whose key ``farm_rules`` holds a list of mappings with the keys
    ``pattern`` and ``farm``. Every value is taken as the text that it is written as, also words
    such as yes or 10. A missing or broken file, or one without such a list, gives no rules: all
    hosts are then in the farm ``other``, and a warning is logged.
    """
    import yaml

    data = read_bytes(spark, path)
    try:
        found = yaml.load(data or b"", yaml.BaseLoader)  # Makes nothing but texts, lists and mappings.
    except (yaml.YAMLError, UnicodeDecodeError) as error:
        log.warning("farm rules in %s cannot be read: %s", path, error)
        return []
    rules = found.get("farm_rules") if isinstance(found, dict) else None
    if not isinstance(rules, list):
        log.warning("no farm rules in %s", path)
        return []
    return [FarmRule(n, *(rule[key] if isinstance(rule, dict) and isinstance(rule.get(key), str)
                          else None for key in ("pattern", "farm")))
            for n, rule in enumerate(rules, 1)]


def rules_table(spark: SparkSession, rules: list[FarmRule]) -> DataFrame:
    """The rules as rows: rule_order, pattern, farm."""
    return spark.createDataFrame([(r.rule_order, r.pattern, r.farm) for r in rules], FARM_RULE_SCHEMA)


def read_rules(spark: SparkSession, tables_dir: str) -> list[FarmRule]:
    """The rules of a folder of tables: its farm_rules table, else its file farm_rules.yaml."""
    if exists(spark, table_path(tables_dir, "farm_rules")):
        return load_rules(read_farm_rules(spark, tables_dir))
    return read_rules_file(spark, f"{tables_dir.rstrip('/')}/farm_rules.yaml")
