"""Validation of the primary key, not-null and foreign key constraints that file storage cannot enforce."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from ticketloom.operators.keyed import find_new_rows
from ticketloom.operators.sizing import fits_broadcast, repartition_before_expansion
from ticketloom.scratch import create_literal_table
from ticketloom.sources.tables import Table


def _any_null(columns: Collection[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def _foreign_key_rule_name(parent: Table) -> str:
    return f"{parent.key[0].removesuffix('_id')}_exists"


def _key_to_json(key: Collection[str]) -> Column:
    return to_json(struct(*key), {"ignoreNullFields": "false"}).alias("key")


def _violation_struct(table: Table, rule: str, violations: Column) -> Column:
    return struct(
        lit(table.name).alias("table_name"),
        lit(rule).alias("rule"),
        violations.alias("violations"),
    )


def _repartition_by_key(df: DataFrame, key: Collection[str]) -> DataFrame:
    """Repartition a large table by primary key. A key takes a few bytes in a shuffle but about 100 in task memory.

    Keys are nearly unique, so map-side aggregation would hold all of a file's keys without shrinking the shuffle.
    """
    return df if fits_broadcast(df) else repartition_before_expansion(df, *key)


def _find_key_violations(
    tables: Mapping[Table, DataFrame], key: Collection[str]
) -> DataFrame:
    """Find duplicate keys, nulls and orphaned rows across tables that share ``key``, in a single aggregation."""
    tagged_dfs = [
        df.select(
            *key,
            lit(table_no).alias("table_no"),
            _any_null([*key, *table.required]).alias("incomplete"),
        )
        for table_no, (table, df) in enumerate(tables.items())
    ]
    is_from_table = {
        table: col("table_no") == table_no for table_no, table in enumerate(tables)
    }
    checks = []
    for table in tables:
        row_count = count_if(is_from_table[table])
        checks.append(
            _violation_struct(
                table, "primary_key", when(~_any_null(key), row_count - 1)
            )
        )
        checks.append(
            _violation_struct(
                table, "not_null", count_if(is_from_table[table] & col("incomplete"))
            )
        )
        for parent in table.parents:
            if parent in tables:
                is_orphan = _any_null(key) | (count_if(is_from_table[parent]) == 0)
                checks.append(
                    _violation_struct(
                        table,
                        _foreign_key_rule_name(parent),
                        when(is_orphan, row_count),
                    )
                )

    violations = col("violations")
    per_key = (
        _repartition_by_key(reduce(DataFrame.union, tagged_dfs), key)
        .groupBy(*key)
        .agg(array(*checks).alias("findings"))
    )
    invalid_keys = per_key.filter(
        reduce(or_, [col("findings")[i]["violations"] > 0 for i in range(len(checks))])
    )
    failed_checks = invalid_keys.select(*key, inline("findings")).filter(violations > 0)
    # Report a separate foreign key violation for each orphaned row.
    one_per_row = array_repeat(lit(1).cast("bigint"), violations.cast("int"))
    counts = when(
        col("rule").isin("primary_key", "not_null"), array(violations)
    ).otherwise(one_per_row)
    return failed_checks.select(
        "table_name", "rule", _key_to_json(key), explode(counts).alias("violations")
    )


def _find_orphans(
    table: Table, child_df: DataFrame, parent: Table, parent_df: DataFrame
) -> DataFrame:
    """Return one violation for each row of ``child_df`` with no match in ``parent_df``."""
    violation = _violation_struct(table, _foreign_key_rule_name(parent), lit(1)).alias(
        "finding"
    )
    return (
        find_new_rows(child_df, parent_df, parent.key)
        .select(violation, _key_to_json(table.key))
        .select("finding.*", "key")
    )


def find_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each constraint violation with its table, rule, key (as JSON) and violating row count."""
    tables_by_key = defaultdict(dict)
    for table, df in tables.items():
        tables_by_key[table.key][table] = df
    violation_dfs = [
        _find_key_violations(group, key) for key, group in tables_by_key.items()
    ]
    violation_dfs += [
        _find_orphans(table, df, parent, tables[parent])
        for table, df in tables.items()
        for parent in table.parents
        if parent not in tables_by_key[table.key]
    ]
    return reduce(lambda acc, df: acc.unionByName(df), violation_dfs)


def count_violations(violations: DataFrame, tables: Collection[Table]) -> DataFrame:
    """Sum the output of :func:`find_violations` by table and rule, reporting zero for rules that pass."""
    rules = [
        (table.name, rule)
        for table in tables
        for rule in (
            "primary_key",
            "not_null",
            *map(_foreign_key_rule_name, table.parents),
        )
    ]
    rules_df = create_literal_table(
        violations.sparkSession, rules, "table_name string, rule string"
    )
    totals = violations.groupBy(rules_df.columns).agg(
        F.sum("violations").alias("violations")
    )
    return rules_df.join(totals, rules_df.columns, "left").fillna(0)
