"""Profile raw tables: sizes, date ranges, value distributions and join keys."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions import quoted
from tillstone.functions.amounts import zero_if_null, sum_or_zero
from tillstone.functions.parsing import as_money, as_time
from tillstone.operators.joins import union_all
from tillstone.operators.ranking import number_rows
from tillstone.sources.literals import create_literal_df

Tables = Mapping[str, DataFrame]

TOTAL = "TOTAL"


def count_rows(tables: Tables) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def sum_with_grand_total(stats: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures per ``table_name`` and add a grand total row named ``TOTAL``."""
    sums = stats.rollup("table_name").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    return sums.fillna({"table_name": TOTAL})


def compute_table_shapes(tables: Tables) -> DataFrame:
    """Count the rows, columns and exact duplicate rows of each table."""

    def compute_shape(name: str, df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(*map(quoted, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        return distinct_rows.select(
            F.lit(name).alias("table_name"),
            sum_or_zero("_copies").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            (sum_or_zero("_copies") - F.count("*")).alias("repeated_rows"),
        )

    return union_all(compute_shape(name, df) for name, df in tables.items())


def orders_profile(orders: DataFrame) -> DataFrame:
    """Summarize the orders in one row: table size, date range, and the min, max and mean of the valid totals.

    The lexicographic min and max are included too, as a query on a raw string-typed table would report those.
    """
    typed = orders.select(
        as_time("created_at").alias("created_at"),
        as_money("total").alias("amount"),
        F.trim("total").alias("text"),
    )
    total_text = F.when(F.col("amount").isNotNull(), F.col("text"))
    return typed.agg(
        F.count("*").alias("total_rows"),
        F.lit(len(orders.columns)).alias("column_count"),
        F.min("created_at").alias("min_date"),
        F.max("created_at").alias("max_date"),
        F.min("amount").alias("min_total"),
        F.max("amount").alias("max_total"),
        F.min(total_text).alias("min_total_text"),
        F.max(total_text).alias("max_total_text"),
        F.try_divide(F.sum("amount").cast("double"), F.count("amount")).alias(
            "avg_total"
        ),
    )


def status_counts(orders: DataFrame) -> DataFrame:
    """Count orders per raw status, most frequent first. Status is free text, so its cardinality is unbounded."""
    counts = (
        orders.filter("status IS NOT NULL")
        .groupBy("status")
        .agg(F.count("*").alias("order_count"))
    )
    ranked = number_rows(counts, [], [F.desc("order_count"), "status"], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _unpivot_tables(tables: Tables) -> DataFrame:
    """Unpivot the tables to one string ``value`` per cell, with a ``column_no`` that is unique across tables."""
    unpivoted_dfs, offset = [], 0
    for df in tables.values():
        values = F.array(*(F.col(quoted(name)).cast("string") for name in df.columns))
        unpivoted_dfs.append(
            df.select(F.posexplode(values)).selectExpr(
                f"pos + {offset} AS column_no", "col AS value"
            )
        )
        offset += len(df.columns)
    return union_all(unpivoted_dfs)


def _label_column_stats(
    tables: Tables, stats: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Replace ``column_no`` with the table and column names. Counts default to 0 for empty tables."""
    names = [(table, column) for table, df in tables.items() for column in df.columns]
    labels = create_literal_df(
        stats.sparkSession,
        [(column_no, *name) for column_no, name in enumerate(names)],
        "column_no int, table_name string, column_name string",
    )
    return (
        labels.join(stats, "column_no", "left")
        .drop("column_no")
        .fillna(0, list(count_columns))
    )


def _count_values(tables: Tables) -> DataFrame:
    return (
        _unpivot_tables(tables)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("rows"))
    )


def profile_date_ranges(tables: Tables) -> DataFrame:
    """Parse each column as timestamps and report its range, distinct days, and null and unparsable counts."""
    cells = _unpivot_tables(tables).withColumn("time", as_time("value"))
    daily_stats = cells.groupBy(
        "column_no", F.col("time").cast("date").alias("day")
    ).agg(
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
        F.count_if(F.isnull("value")).alias("nulls"),
        (F.count("value") - F.count("time")).alias("unparsable"),
    )
    date_ranges = daily_stats.groupBy("column_no").agg(
        F.min("earliest").alias("min_time"),
        F.max("latest").alias("max_time"),
        F.count("day").alias("days_present"),
        F.sum("nulls").alias("null_count"),
        F.sum("unparsable").alias("unparsable_count"),
    )
    return _label_column_stats(
        tables, date_ranges, ["days_present", "null_count", "unparsable_count"]
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Report each column's null, blank and distinct counts, maximum length and most frequent value."""
    value, row_count = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("rarity"), value))
    )
    profile = (
        _count_values(tables)
        .groupBy("column_no")
        .agg(
            F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", row_count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
    return _label_column_stats(
        tables, profile, ["null_count", "blank_count", "distinct_count"]
    )


def compute_text_fingerprint(tables: Tables) -> DataFrame:
    """Compute per-column metrics of string-typed tables to detect values lost, trimmed or split in transit."""
    value, row_count = F.col("value"), F.col("rows")
    metrics = {
        "row_count": F.sum(row_count),
        "empty_count": F.sum(F.when(value == "", row_count)),
        "distinct_count": F.count(value),
        "char_count": F.sum(F.length(value) * row_count),
    }
    stats = (
        _count_values(tables)
        .groupBy("column_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return _label_column_stats(tables, stats, list(metrics))


def measure_text_volume(tables: Tables) -> DataFrame:
    """Count the rows, empty fields and characters of each string-typed table."""

    def measure_table(name: str, df: DataFrame) -> DataFrame:
        lengths = [F.length(quoted(column)).cast("bigint") for column in df.columns]
        return df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum(F.count_if(length == 0) for length in lengths).alias("empty_fields"),
            sum_or_zero(sum(lengths)).alias("char_count"),
        )

    return union_all(measure_table(name, df) for name, df in tables.items())


def _select_qualified_column(tables: Tables, qualified_name: str) -> DataFrame:
    """Select ``table.column`` as a DataFrame with the single column ``value``."""
    table, column = qualified_name.split(".")
    return tables[table].select(F.col(column).alias("value"))


def check_value_domains(
    tables: Tables, allowed_values: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count rows per value of each ``table.column`` in ``allowed_values`` and flag whether the value is allowed."""
    return union_all(
        _select_qualified_column(tables, name)
        .groupBy(F.lit(name).alias("column_name"), "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "is_allowed", F.coalesce(F.col("value").isin(*values), F.lit(False))
        )
        for name, values in allowed_values.items()
    )


def profile_join_cardinalities(
    tables: Tables, key_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Report the null keys, orphan rows and fan-out for each pair of ``table.column`` join keys.

    The joins are not executed. Counting each key on both sides gives the same metrics without a row explosion.
    """
    keys = union_all(
        _select_qualified_column(tables, name).select(
            "value", F.lit(index).alias("link"), F.lit(side == 0).alias("is_left")
        )
        for index, key_pair in enumerate(key_pairs)
        for side, name in enumerate(key_pair)
    )
    key_counts = keys.groupBy("link", "value").agg(
        F.count_if("is_left").alias("on_left"),
        F.count_if(~F.col("is_left")).alias("on_right"),
    )
    left_count = F.col("on_left")
    right_count = F.col("on_right")
    has_key = F.col("value").isNotNull()
    metrics = {
        "left_rows": F.sum(left_count),
        "null_keys": F.sum(F.when(~has_key, left_count)),
        "orphan_rows": F.sum(F.when(has_key & (right_count == 0), left_count)),
        "repeated_right_keys": F.count_if(has_key & (right_count > 1)),
        "joined_rows": F.sum(F.when(has_key, left_count * right_count)),
    }
    stats = key_counts.groupBy("link").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.count_if(has_key & (left_count > 1)).alias("repeated_left_keys"),
    )
    labels = create_literal_df(
        stats.sparkSession,
        [(index, *key_pair) for index, key_pair in enumerate(key_pairs)],
        "link int, left_column string, right_column string",
    )
    many_to_one = zero_if_null("repeated_right_keys") == 0
    return labels.join(stats, "link", "left").select(
        "left_column",
        "right_column",
        *(zero_if_null(name).alias(name) for name in metrics),
        many_to_one.alias("many_to_one"),
        (many_to_one & (zero_if_null("repeated_left_keys") == 0)).alias("one_to_one"),
    )
