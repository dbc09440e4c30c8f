"""Forward and backward filling of nulls within each series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourahead.columns import SERIES
from hourahead.operators import skew


def forward_fill(
    hourly: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES,
    order: str = "ts",
) -> DataFrame:
    """Replace each null with the previous non-null value, with no limit on gap length."""
    window = _cumulative_window(Window.partitionBy(*keys).orderBy(order))
    return hourly.withColumns(
        {name: F.last(name, True).over(window) for name in columns}
    )


def backward_fill(
    hourly: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES,
    order: str = "ts",
) -> DataFrame:
    """Replace each null with the next non-null value, with no limit on gap length."""
    # Spark rescans an unbounded-following frame for every row, so reverse the sort order instead.
    window = _cumulative_window(Window.partitionBy(*keys).orderBy(F.desc(order)))
    return hourly.withColumns(
        {name: F.last(name, True).over(window) for name in columns}
    )


def fill_gaps(
    hourly: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES,
    order: str = "ts",
) -> DataFrame:
    """Forward-fill and then backward-fill nulls, using a single sort.

    Forward filling leaves only leading nulls, which take the series' first non-null value.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    running_window = _cumulative_window(window)
    full_window = _unbounded_window(window)
    return hourly.withColumns(
        {
            name: F.coalesce(
                F.last(name, True).over(running_window),
                F.first(name, True).over(full_window),
            )
            for name in columns
        }
    )


def fill_array_gaps(
    rows: DataFrame, column: str, keys: Sequence[str], order: str
) -> DataFrame:
    """Fill an array column element-wise like `fill_gaps`. For short series, such as yearly data."""
    value_cols = [name for name in rows.columns if name not in (*keys, order)]
    sorted_rows = F.sort_array(F.collect_list(F.struct(order, *value_cols))).alias(
        "_rows"
    )
    arrays = F.col("_rows")[column]

    def coalesce_elements(values: Column, fallback: Column) -> Column:
        return F.zip_with(values, fallback, lambda x, y: F.coalesce(x, y))

    def append_filled(acc: Column, values: Column) -> Column:
        return F.concat(acc, F.array(coalesce_elements(values, F.element_at(acc, -1))))

    first_values = F.aggregate(arrays, F.get(arrays, 0), coalesce_elements)
    filled = F.slice(
        F.aggregate(arrays, F.array(first_values), append_filled), 2, F.size(arrays)
    )
    exploded_rows = F.inline(
        F.zip_with("_rows", filled, lambda row, values: row.withField(column, values))
    )
    return (
        rows.groupBy(*keys)
        .agg(sorted_rows)
        .select(*keys, exploded_rows)
        .select(rows.columns)
    )


def fill_raw_gaps(
    rows: DataFrame,
    columns: Sequence[str],
    tiebreaker: str,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Fill raw rows like `fill_gaps` and add `n_filled`.

    Rows are ordered by `ts` and the sequential `tiebreaker` column. Each block of a series,
    normally one day, is filled independently. Values carried across blocks come from a summary
    with one row per block, so no task ever sorts a whole series.
    """
    block_keys = [*keys, "_block"]
    blocked_df = _add_block_key(rows, tiebreaker, keys)
    boundary_aggs = [
        F.expr(
            f"{agg_func}(`{name}`, nvl2(`{name}`, struct(ts, `{tiebreaker}`), null)) as {prefix}_{i}"
        )
        for i, name in enumerate(columns)
        for prefix, agg_func in (("_first", "min_by"), ("_last", "max_by"))
    ]
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = _unbounded_window(summary_window)
    initial_values = [
        F.coalesce(
            F.last(f"_last_{i}", True).over(preceding_blocks),
            F.first(f"_first_{i}", True).over(all_blocks),
        ).alias(f"_opening_{i}")
        for i in range(len(columns))
    ]
    summary_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*boundary_aggs)
        .select(*block_keys, *initial_values)
    )

    block_window = _cumulative_window(
        Window.partitionBy(*block_keys).orderBy("ts", tiebreaker)
    )
    filled_cols = {
        name: F.coalesce(F.last(name, True).over(block_window), f"_opening_{i}")
        for i, name in enumerate(columns)
    }
    n_non_null = F.expr(" + ".join(f"nvl2(`{name}`, 1, 0)" for name in columns))
    return (
        blocked_df.join(summary_df, block_keys)
        .withColumns({"_present": n_non_null, **filled_cols})
        .select(*rows.columns, (n_non_null - F.col("_present")).alias("n_filled"))
    )


def build_fill_report(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), **figures: Column
) -> DataFrame:
    """Report `nulls_before` and `nulls_after` filling per column, plus any aggregates in `figures`.

    The input must include `filled`, which lists the columns that were null before filling
    (see `null_column_names`).
    """
    counts_sql = ", ".join(
        f"named_struct('column_name', '{name}', "
        f"'nulls_before', count_if(find_in_set('{name}', filled) > 0), "
        f"'nulls_after', count_if(`{name}` is null))"
        for name in columns
    )
    totals_df = rows.groupBy(*keys).agg(
        F.expr(f"array({counts_sql}) as _counts"),
        *(agg_expr.alias(name) for name, agg_expr in figures.items()),
    )
    return totals_df.select(*keys, F.inline("_counts"), *figures)


def _add_block_key(rows: DataFrame, tiebreaker: str, keys: Sequence[str]) -> DataFrame:
    """Add `_block`, an order-preserving partition key: the date, subdivided for skewed days."""
    dated_df = rows.withColumn("_day", F.col("ts").cast("date"))
    skewed_days_df = skew.find_skewed_days(rows, keys).withColumn("_cut", F.lit(True))
    if skewed_days_df.isEmpty():
        return dated_df.withColumnRenamed("_day", "_block")
    flagged_df = skew.join_lookup(dated_df, skewed_days_df, [*keys, "_day"], "left")
    sub_block_sql = (
        f"if(_cut, struct(ts, `{tiebreaker}` div {skew.ROWS_PER_TASK}), null)"
    )
    return flagged_df.selectExpr("*", f"struct(_day, {sub_block_sql}) as _block")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
