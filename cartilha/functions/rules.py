"""Data quality rules as SQL predicates, and expressions that report which rules a row fails.

A rule set maps failure reasons to predicates, in order of precedence. A row passes a rule only if the
predicate is true, so a null fails unless the rule allows it with `optional`.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.domain import (
    FIRST_YEAR,
    LAST_YEAR,
    MUNICIPALITY_CODE_DIGITS,
    NETWORK_LABELS,
)


def matches(text: str, pattern: str) -> str:
    """Build a full-match regex predicate. Unlike `$`, its end anchor does not ignore a trailing newline."""
    return rf"{text} RLIKE r'^(?:{pattern})\z'"


def is_fraction(column: str) -> str:
    """Build a predicate that checks the value is in [0, 1]. NaN fails the check."""
    return f"({column} >= 0 AND {column} <= 1)"


def optional(column: str, rule: str) -> str:
    """Wrap a rule so that it also passes when the column is null."""
    return f"({column} IS NULL OR {rule})"


VALID_YEAR = f"(ano >= {FIRST_YEAR} AND ano <= {LAST_YEAR})"
STATE_FORMAT = matches("sigla_uf", "[A-Z]{2}")
MUNICIPALITY_FORMAT = matches("id_municipio", f"[0-9]{{{MUNICIPALITY_CODE_DIGITS}}}")
KNOWN_NETWORK = f"rede IN {tuple(NETWORK_LABELS)}"
VALID_RATE = is_fraction("taxa_alfabetizacao")


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the row's first failure reason, or null if all rules pass."""
    branches = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in rules.items()
    )
    return F.expr(f"CASE {branches} END")


def all_failed_rules(rules: Mapping[str, str]) -> Column:
    """Return an array of the row's failure reasons, in rule order."""
    reasons = ", ".join(
        f"if({rule}, NULL, '{reason}')" for reason, rule in rules.items()
    )
    return F.expr(f"array_compact(array({reasons}))")


def all_rules_pass(rules: Mapping[str, str]) -> str:
    """Build a non-nullable predicate that is true when the row passes every rule."""
    return f"coalesce({' AND '.join(f'({rule})' for rule in rules.values())}, false)"
