"""Build label columns for validation results from mappings of names to SQL conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Conditions = Mapping[str, str]


def first_matching_label(
    conditions: Conditions, otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none matches."""
    cases = [
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    ]
    if otherwise is not None:
        cases.append(f"ELSE '{otherwise}'")
    return F.expr(f"CASE {' '.join(cases)} END")


def first_failed_rule(rules: Conditions, otherwise: str | None = None) -> Column:
    """Return the name of the first rule that evaluates to false or null, or ``otherwise`` if all pass."""
    return first_matching_label(
        {name: f"({rule}) IS NOT TRUE" for name, rule in rules.items()}, otherwise
    )


def all_matching_labels(conditions: Conditions) -> Column:
    """Return the names of all true conditions as a sorted array."""
    label_exprs = ", ".join(
        f"if({conditions[name]}, '{name}', '')" for name in sorted(conditions)
    )
    return F.expr(f"array_remove(array({label_exprs}), '')")


def join_labels(labels: Column | str) -> Column:
    """Join an array of labels into a comma-separated string for tabular output."""
    return F.array_join(labels, ",")
