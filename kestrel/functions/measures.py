"""Row formulas: unit conversion, validity rules and exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so that totals are exact and do not depend on
# the order in which partitions are combined.  Six places keep cents exact and
# leave room for prices times rates.
MONEY = "decimal(22,6)"

# Whole-star ratings accepted as valid.
VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def tenths_c_to_f(value: Column) -> Column:
    """Tenths of a degree Celsius to Fahrenheit: times 0.1, times 1.8, plus 32, in that order."""
    return value.cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def money(value: Column) -> Column:
    """``value`` as the exact decimal type used for money."""
    return value.cast(MONEY)


def exact_sum(value: Column) -> Column:
    """Sum of a double column taken as decimals, returned as a double."""
    return F.sum(money(value)).cast("double")


def valid_rating(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """A rating row is usable when its ids and rating are present and the rating is 1 to 5 whole stars."""
    return user_id.isNotNull() & movie_id.isNotNull() & rating.isNotNull() & rating.isin(*VALID_STARS)


def rating_reject_reason(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """Why a rating row is not valid, or null when it is."""
    return (
        F.when(user_id.isNull(), F.lit("missing user_id"))
        .when(movie_id.isNull(), F.lit("missing movie_id"))
        .when(rating.isNull(), F.lit("missing rating"))
        .when(~rating.isin(*VALID_STARS), F.lit("rating not 1-5 whole stars"))
    )
