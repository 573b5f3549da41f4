"""Score how well the values at each field position of a file match each invoice column.

Labels are matched by dimension lookup, dates and times by format, and numbers by the arithmetic relationships between
invoice amounts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, to_time
from starmart.functions.labels import strip
from starmart.operators.joins import lookup
from starmart.plans.star import Star
from starmart.schema import (
    BRANCH,
    CUSTOMER,
    INVOICE_COLUMNS,
    PAYMENT,
    PRODUCT,
    RAW_LABEL_COLUMNS,
    STAGED_NAMES,
    TAX_RATE,
)

_TAX_RATE = float(TAX_RATE)
# Amounts may have been rounded to cents.
_TOLERANCE = 0.011


def count_votes(records: DataFrame, star: Star) -> DataFrame:
    """Return the value count (``voters``) and per-column ``votes`` for each file and ``position`` in ``fields``.

    Each value scores 1 for an invoice column it matches, 0 for a possible match and -1 for a mismatch.
    """
    line_key = F.struct("file_path", "line_no")
    return _aggregate_votes(
        lookup(
            _extract_value_features(records),
            (_label_vocabulary(star), ["word"]),
            spread_by=line_key,
            how="left",
        )
    )


def _label_vocabulary(star: Star) -> DataFrame:
    """Return each distinct lowercased dimension label with the columns it occurs in."""
    labels = [
        star.members(dimension).unpivot([], dimension.key, "column", "label")
        for dimension in (BRANCH, CUSTOMER, PRODUCT, PAYMENT)
    ]
    by_label = (
        reduce(DataFrame.union, labels)
        .filter(F.col("label") != "")
        .groupBy(F.lower("label").alias("word"))
    )
    return by_label.agg(F.collect_set("column").alias("known_in"))


def _parse_number(field: Column) -> Column:
    return F.when(field.rlike(r"\A[+-]?+[\d.]++(?:[eE]|\z)"), field.try_cast("double"))


def _is_close(a: Column, b: Column | float) -> Column:
    return F.abs(a - b) <= _TOLERANCE


def _is_integer(number: Column) -> Column:
    return number == F.rint(number)


def is_data_row(fields: Column) -> Column:
    """Check whether a first line is a data row. Headers never contain a date, a time or a fractional number."""
    return F.exists(
        fields,
        lambda field: to_date(field).isNotNull()
        | to_time(field).isNotNull()
        | ~_is_integer(_parse_number(field)),
    ).eqNullSafe(True)


def _extract_value_features(records: DataFrame) -> DataFrame:
    """Return one row per non-null value, with arithmetic features of its record that don't depend on field order.

    ``cost`` is the number whose tax and gross amount also appear in the record, if any. ``counts`` holds the candidate
    quantities: integers that yield that cost when multiplied by another number in the record.
    """

    def contains_amount(amount: Column) -> Column:
        return F.exists("figures", lambda number: _is_close(number, amount))

    candidate_costs = F.filter(
        "figures",
        lambda cost: (cost != 0)
        & contains_amount(cost * _TAX_RATE)
        & contains_amount(cost * (1 + _TAX_RATE)),
    )
    largest_cost = F.array_max(
        F.transform(
            candidate_costs, lambda cost: F.struct(F.abs(cost), cost.alias("cost"))
        )
    )["cost"]

    def is_candidate_quantity(number: Column) -> Column:
        return _is_integer(number) & F.exists(
            "figures", lambda price: _is_close(price * number, F.col("cost"))
        )

    features = (
        records.withColumn("numbers", F.transform("fields", _parse_number))
        .withColumn("figures", F.array_distinct(F.array_compact("numbers")))
        .withColumn("cost", largest_cost)
        .withColumn("counts", F.filter("figures", is_candidate_quantity))
        .select(
            "file_path",
            "line_no",
            "numbers",
            "cost",
            "counts",
            F.posexplode("fields").alias("position", "text"),
        )
        .filter(F.isnotnull("text"))
        .withColumn("number", F.get("numbers", "position"))
    )
    return features.withColumn(
        "word", F.when(F.isnull("number"), F.lower(strip(F.col("text"))))
    ).drop("numbers")


def _aggregate_votes(features: DataFrame) -> DataFrame:
    text = F.col("text")
    number = F.col("number")
    cost = F.col("cost")
    value_type = (
        F.when(number.isNotNull(), "number")
        .when(F.isnotnull("known_in"), "label")
        .when(to_date(text).isNotNull(), "date")
        .when(to_time(text).isNotNull(), "time")
        .when(text.rlike(r"\d{3}") & (F.length(text) <= 20), "code")
        .otherwise("text")
    )

    def has_type(*value_types: str) -> Column:
        return F.col("kind").isin(*value_types)

    def reconciles(condition: Column) -> Column:
        """Match numbers that satisfy ``condition``, or any number if the record's cost could not be inferred."""
        return number.isNotNull() & (cost.isNull() | condition)

    is_numeric = number.isNotNull()
    rules_by_column = {
        "invoice_id": (has_type("code"), has_type("text") | _is_integer(number)),
        **{
            label: (
                F.array_contains("known_in", STAGED_NAMES.get(label, label)),
                has_type("text", "code"),
            )
            for label in RAW_LABEL_COLUMNS
        },
        "unit_price": (
            reconciles(
                F.array_contains(
                    "counts", F.rint(F.try_divide(cost, number) * 100) / 100
                )
            ),
            is_numeric,
        ),
        "quantity": (
            _is_integer(number) & reconciles(F.array_contains("counts", number)),
            _is_integer(number),
        ),
        "tax_5_percent": (reconciles(_is_close(number, cost * _TAX_RATE)), is_numeric),
        "sales_amount": (
            reconciles(_is_close(number, cost * (1 + _TAX_RATE))),
            is_numeric,
        ),
        "sale_date": (has_type("date"), F.lit(False)),
        "sale_time": (has_type("time"), F.lit(False)),
        "cogs": (reconciles(_is_close(number, cost)), is_numeric),
        "gross_margin_percentage": (
            _is_close(number, 100 * _TAX_RATE / (1 + _TAX_RATE)),
            is_numeric,
        ),
        "gross_income": (reconciles(_is_close(number, cost * _TAX_RATE)), is_numeric),
        "rating": (
            number.between(1, 10) & _is_close(number * 10, F.rint(number * 10)),
            is_numeric,
        ),
    }
    rules = map(rules_by_column.get, INVOICE_COLUMNS)
    votes = [
        F.sum(F.when(is_match, 1).when(is_possible_match, 0).otherwise(-1))
        for is_match, is_possible_match in rules
    ]
    by_position = features.withColumn("kind", value_type).groupBy(
        "file_path", "position"
    )
    return by_position.agg(F.array(*votes).alias("votes"), F.count("*").alias("voters"))
