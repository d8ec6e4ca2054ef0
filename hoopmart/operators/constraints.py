"""Queries that find constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnRules:
    """NOT NULL and maximum character length constraints for a table's columns."""

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)

    def tests(self) -> Iterator[tuple[str, str, str]]:
        """Yield each rule's name, its column, and a SQL predicate that matches violating rows."""
        for column in self.not_null:
            yield "not_null", column, f"{column} IS NULL"
        for column, limit in self.max_length.items():
            yield "max_length", column, f"length({column}) > {limit}"


def find_violations(
    df: DataFrame,
    keep: Sequence[str],
    detail_columns: Sequence[str],
    checks: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per input row and violated check, using a single scan.

    `checks` maps each SQL violation predicate to the SQL expressions that fill `detail_columns`.
    """

    def build_violation_struct(values: Sequence[str]) -> str:
        fields = (
            f"'{name}', {value}"
            for name, value in zip(detail_columns, values, strict=True)
        )
        return f"named_struct({', '.join(fields)})"

    violation_exprs = (
        f"IF({predicate}, {build_violation_struct(values)}, NULL)"
        for predicate, values in checks.items()
    )
    return (
        df.filter(" OR ".join(f"({predicate})" for predicate in checks))
        .selectExpr(*keep, f"explode(array({', '.join(violation_exprs)})) AS finding")
        .filter("finding IS NOT NULL")
        .selectExpr("* EXCEPT (finding)", "finding.*")
    )


def find_rule_violations(
    df: DataFrame, keep: Sequence[str], rules: ColumnRules
) -> DataFrame:
    """Return one row per rule violation, with the `keep` columns. Empty strings are not null."""
    checks = {
        predicate: [f"'{column}'", f"'{rule}'", f"length(string({column}))"]
        for rule, column, predicate in rules.tests()
    }
    return find_violations(
        df, keep, ["column_name", "rule_name", "text_length"], checks
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicated `key_value` and its row count. Keys containing a null are ignored."""
    return (
        df.filter(" AND ".join(f"{column} IS NOT NULL" for column in key_columns))
        .groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .selectExpr(
            f"concat_ws(':', {', '.join(key_columns)}) AS key_value",
            "count AS occurrences",
        )
    )
