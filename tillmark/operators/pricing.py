"""Round prices to the chain's approved price endings.

Below 100, a price ladder maps each cent value to the approved price at or below it. Above 100, an approved
price is a whole number whose last digit is 4 to 9. A price of exactly 100 is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DecimalType

from tillmark.functions.text import quoted

LADDER_MAX_PRICE = 100
MIN_LAST_DIGIT = 4


def _price_bucket_sql(price_sql: str) -> str:
    return f"INT(greatest(least(floor({price_sql}), {LADDER_MAX_PRICE}), -1))"


def _bucket_price_ladder(ladder: DataFrame) -> DataFrame:
    """Pair each approved price with the previous one and emit a row per bucket (``_unit``) in that range.

    This turns the lookup of the next approved price into an equi-join with a single match. The unpartitioned
    window stays small because there is at most one approved price per cent below the ladder's maximum.
    """
    approved_prices = ladder.selectExpr("approved_price AS _rung").dropna().distinct()
    price_ranges = approved_prices.selectExpr(
        "_rung", "lag(_rung) OVER (ORDER BY _rung) AS _rung_before"
    )
    first_bucket_sql = (
        f"IF(_rung_before IS NULL, -1, {_price_bucket_sql('_rung_before')})"
    )
    return price_ranges.selectExpr(
        "*",
        f"explode(sequence({first_bucket_sql}, {_price_bucket_sql('_rung')})) AS _unit",
    )


def _price_range_case_sql(ladder_sql: str, above_ladder_sql: str) -> str:
    return f"CASE sign(_cents - {LADDER_MAX_PRICE}) WHEN -1 THEN {ladder_sql} WHEN 0 THEN _exact ELSE {above_ladder_sql} END"


def _get_rounded_price_type(price_type: DataType) -> DecimalType:
    """Return a decimal type wide enough for cents, a decimal input's full scale and a carry from rounding up."""
    if not isinstance(price_type, DecimalType):
        return DecimalType(20, 4)
    scale = max(2, price_type.scale)
    return DecimalType(
        min(38, max(20, price_type.precision - price_type.scale + 1 + scale)), scale
    )


def with_price_endings(
    df: DataFrame,
    price_column: str,
    ladder: DataFrame,
    *,
    down: str | None = "price_down",
    up: str | None = "price_up",
) -> DataFrame:
    """Add or replace the columns named by ``down`` and ``up`` with ``price_column`` rounded in each direction.

    Pass None to skip a direction. The rounding rule is selected using the price rounded to cents, then
    applied to the exact price: 109.999 uses the rule for 110 and rounds down to 99.
    """
    if not (down or up):
        raise ValueError("ask for at least one direction of rounding")
    if price_column not in df.columns:
        raise ValueError(f"there is no column {price_column} among {df.columns}")
    is_decimal = isinstance(df.schema[price_column].dataType, DecimalType)
    exact_price_sql = (
        quoted(price_column)
        if is_decimal
        else f"try_cast({quoted(price_column)} AS DECIMAL(28, 12))"
    )
    prices = df.selectExpr(
        "*", f"{exact_price_sql} AS _exact", f"round({exact_price_sql}, 2) AS _cents"
    )

    rounded_columns = {}
    if down:
        floor_lookup = ladder.selectExpr(
            "price AS _ladder_cents", "approved_price AS _ladder_floor"
        )
        prices = prices.join(floor_lookup, expr("_cents = _ladder_cents"), "left")
        previous_nine_ending_sql = "floor(_exact, -1) - 1"
        integer_price_sql = f"IF(floor(_cents) % 10 < {MIN_LAST_DIGIT}, {previous_nine_ending_sql}, floor(_exact))"
        rounded_columns[down] = expr(
            _price_range_case_sql("_ladder_floor", integer_price_sql)
        )
    if up:
        join_condition = f"{_price_bucket_sql('_exact')} = _unit AND _exact <= _rung AND (_exact > _rung_before) IS NOT FALSE"
        prices = prices.join(_bucket_price_ladder(ladder), expr(join_condition), "left")
        lowest_ending_sql = f"floor(ceil(_exact), -1) + {MIN_LAST_DIGIT}"
        integer_price_sql = f"IF(ceil(_cents) % 10 < {MIN_LAST_DIGIT}, {lowest_ending_sql}, ceil(_exact))"
        rounded_columns[up] = expr(_price_range_case_sql("_rung", integer_price_sql))
    cast_columns = {
        name: column.cast(_get_rounded_price_type(df.schema[price_column].dataType))
        for name, column in rounded_columns.items()
    }
    return prices.withColumns(cast_columns).select(
        *map(quoted, dict.fromkeys([*df.columns, *rounded_columns]))
    )
