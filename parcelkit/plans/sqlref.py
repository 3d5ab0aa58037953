"""Reference SQL: independent DuckDB formulations of what queries return.

Each ``.sql`` file in ``sql/`` reads the source tables (or relations named in
its header comment) by their table names. :func:`with_relations` binds those
relations, so a statement over the prepared table can be run from the raw
tables alone.
"""

from __future__ import annotations

import functools
import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


@functools.cache
def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _strip_comments(sql: str) -> str:
    lines = sql.splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines)


def with_relations(body: str, **relations: str) -> str:
    """``body`` with each keyword bound as a common table expression."""
    body = _strip_comments(body)
    ctes = ",\n".join(f"{name} AS (\n{_strip_comments(sql)}\n)" for name, sql in relations.items())
    if not ctes:
        return body
    m = re.match(r"\s*WITH\s", body, flags=re.IGNORECASE)
    if m:
        return f"WITH {ctes},\n{body[m.end():]}"
    return f"WITH {ctes}\n{body}"


def extract_sql() -> str:
    return load("acquire_extract")


def prepared_sql() -> str:
    return with_relations(load("prepare_properties"), extract=extract_sql())


def over_prepared(name: str) -> str:
    """A statement of ``sql/<name>.sql`` that reads a relation named prepared."""
    return with_relations(load(name), prepared=prepared_sql())


def split_sql() -> str:
    return with_relations(load("split_prepared"), prepared=prepared_sql())


def over_split(name: str) -> str:
    """A statement of ``sql/<name>.sql`` that reads a relation named split."""
    return with_relations(load(name), split=split_sql())


def over_extract(name: str) -> str:
    return with_relations(load(name), extract=extract_sql())


# Statements over the source tables only.
OVER_SOURCES = [
    "nulls_by_column", "nulls_by_row", "describe_columns", "value_counts", "mean_median", "sort_rows",
    "remove_outliers_iqr", "union_by_name", "impute_mode", "correlation_matrix", "binned_counts",
    "sample_rows", "latest_sale", "latest_sale_date", "decoded_properties", "latest_sale_upsert_stream",
]
# Statements over the extract.
OVER_EXTRACT = ["frequency_table", "logerror_by_county_month", "column_info", "column_roles"]
# Statements over the split table.
OVER_SPLIT = ["scale_min_max", "scale_standard", "baseline_errors", "select_k_best"]
# Statements over the prepared table.
OVER_PREPARED = [
    "describe_by_class", "crosstab_margins", "melt_long", "expected_counts", "target_rate", "letter_values",
    "pair_trends", "box_stats", "histogram", "group_density", "group_points",
]


def reference_sql() -> dict[str, str]:
    """Job name to a DuckDB statement over the source tables that returns
    the same rows."""
    out = {"acquire_pipeline": extract_sql(), "prepare_properties": prepared_sql()}
    out.update({n: load(n) for n in OVER_SOURCES})
    out.update({n: over_extract(n) for n in OVER_EXTRACT})
    out.update({n: over_prepared(n) for n in OVER_PREPARED})
    out["split_prepared"] = split_sql()
    out.update({n: over_split(n) for n in OVER_SPLIT})
    out["cleaning_shape_delta"] = with_relations(load("cleaning_shape_delta"), extract=extract_sql(), prepared=prepared_sql())
    return out
