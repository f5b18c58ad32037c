"""IQR outlier detection in DuckDB SQL, using a plain sort to compute quartiles."""

from collections.abc import Sequence


def iqr_outlier_ctes(table: str, columns: Sequence[str], *keys: str) -> str:
    """Build the CTEs that flag outliers in the given columns of ``table``.

    The ``boxes`` CTE has the quartiles and fences per ``keys`` and column ``name``. ``judged`` has one row per input row
    and column, with its ``value``, those statistics and ``is_outlier``. An empty table yields one null value per column.
    """
    names_sql = ", ".join(f"('{name}')" for name in columns)
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in columns)
    group_cols = ", ".join([*keys, "name"])

    def quantile_sql(p: float) -> str:
        rank = f"({p}::DOUBLE * (len(v) - 1))"
        low = f"v[floor({rank})::BIGINT + 1]"
        high = f"v[ceil({rank})::BIGINT + 1]"
        return f"{low} + ({high} - {low}) * ({rank} - floor({rank}))"

    return f"""
readings AS (
    SELECT *, CASE name {when_clauses} END AS value FROM (VALUES {names_sql}) AS names(name) LEFT JOIN {table} ON true
),
boxes AS (
    SELECT *, q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence
    FROM (
        SELECT {group_cols}, {quantile_sql(0.25)} AS q1, {quantile_sql(0.5)} AS median, {quantile_sql(0.75)} AS q3
        FROM (SELECT {group_cols}, list(value ORDER BY value) FILTER (value IS NOT NULL) AS v FROM readings GROUP BY ALL)
    )
),
judged AS (
    SELECT *, coalesce(value < lower_fence OR value > upper_fence, false) AS is_outlier
    FROM readings JOIN boxes USING ({group_cols})
)"""
