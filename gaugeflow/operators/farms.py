"""Host-to-farm assignment by an ordered list of substring rules.

Rules are tried in ascending ``rule_order``. A null or empty pattern is skipped; the pattern
``default`` matches every host (and so hides every later rule); any other pattern matches when it
is a case-sensitive substring of the host. The first match gives its farm, or ``other`` when that
farm is null. A null or empty host, no match and an empty rule list all give ``other``.

The rules are read once per run. A rule list is configuration, so it is carried as an array
literal that every task searches in order, with no join, however many rules there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"
DEFAULT_PATTERN = "default"


@dataclass(frozen=True)
class FarmRule:
    rule_order: int
    pattern: str | None
    farm: str | None


def load_rules(rules: DataFrame) -> list[FarmRule]:
    """Read the rule table once, in priority order."""
    rows = rules.select("rule_order", "pattern", "farm").orderBy("rule_order").collect()
    return [FarmRule(r["rule_order"], r["pattern"], r["farm"]) for r in rows]


def live_rules(rules: list[FarmRule]) -> list[FarmRule]:
    """Rules that can decide a host: non-empty patterns, up to and including ``default``."""
    out = []
    for rule in rules:
        if not rule.pattern:
            continue
        out.append(rule)
        if rule.pattern == DEFAULT_PATTERN:
            break
    return out


def first_match(host: Column, rules: list[FarmRule]) -> Column:
    """The place of the first live rule that matches ``host``, from 1; NULL if there is none."""
    patterns = [r.pattern for r in live_rules(rules)]
    catch_all = F.lit(None).cast("int")
    if patterns and patterns[-1] == DEFAULT_PATTERN:
        patterns.pop()
        catch_all = F.lit(len(patterns) + 1)
    if not patterns:
        return F.when(host != "", catch_all)
    found = F.array_position(F.transform(F.lit(patterns), lambda p: F.contains(host, p)), F.lit(True))
    return F.when(host != "", F.when(found > 0, found.cast("int")).otherwise(catch_all))


def farm_of(host: Column, rules: list[FarmRule]) -> Column:
    """The farm that the ordered rules give for ``host``."""
    farms = [OTHER if r.farm is None else r.farm for r in live_rules(rules)]
    if not farms:
        return F.lit(OTHER)
    return F.coalesce(F.get(F.lit(farms), first_match(host, rules) - 1), F.lit(OTHER))


def assign_farm(hosts: DataFrame, rules: list[FarmRule], host_col: str = "host") -> DataFrame:
    """Add ``farm`` to each row by the rules applied to ``host_col``."""
    return hosts.withColumn("farm", farm_of(F.col(host_col), rules))


def farm_rules_audit(rules_df: DataFrame, observed_hosts: DataFrame) -> DataFrame:
    """Check a rule list against the hosts seen in the logs.

    status is ``skipped`` for a null or empty pattern, ``unreachable`` when an earlier live rule
    is ``default`` or a substring of this pattern (that rule always wins first), else
    ``active``. hosts counts the distinct non-empty observed hosts that the rule decides.
    """
    rules = load_rules(rules_df)
    statuses = []
    earlier: list[str] = []
    for rule in rules:
        if not rule.pattern:
            status = "skipped"
        elif any(p == DEFAULT_PATTERN or p in rule.pattern for p in earlier):
            status = "unreachable"
        else:
            status = "active"
        if rule.pattern:
            earlier.append(rule.pattern)
        statuses.append((rule.rule_order, status))
    status_df = rules_df.sparkSession.createDataFrame(statuses, "rule_order int, status string")

    hosts = observed_hosts.select("host").where(F.col("host").isNotNull() & (F.col("host") != ""))
    orders = [r.rule_order for r in live_rules(rules)]
    deciding = (F.get(F.lit(orders), first_match(F.col("host"), rules) - 1) if orders
                else F.lit(None)).cast("int")
    hosts = hosts.distinct()
    decided = (hosts.select(deciding.alias("rule_order"))
               .where(F.col("rule_order").isNotNull())
               .groupBy("rule_order").agg(F.count(F.lit(1)).alias("hosts")))
    return (rules_df.join(status_df, "rule_order", "left")
            .join(decided, "rule_order", "left")
            .select("rule_order", "pattern", "farm", "status",
                    F.when(F.col("status") == "active", F.coalesce("hosts", F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("hosts"),
                    F.coalesce("farm", F.lit(OTHER)).alias("effective_farm")))
