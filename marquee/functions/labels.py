"""The two film labels and the aggregate expressions that resolve their values.

A label is a one-letter code, or null if unknown. Aggregates operate on the letter's ASCII code, bit-packed with
the day where order matters. Numeric values let Spark use hash aggregation, whereas the minimum of a string or
a struct forces sort-based aggregation, which takes about twice as long.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    pmod,
    raise_error,
    shiftleft,
    shiftright,
    when,
)

FILM_KEY = "movie_cd"
_LETTER_BITS = 8


@dataclass(frozen=True)
class Label:
    """A binary attribute of a film."""

    column: str
    short: str
    parameter: str
    yes: str
    no: str

    @property
    def since(self) -> str:
        """Name of the column that holds the day on which the label became known."""
        return f"{self.short}_since"

    def number(self) -> Column:
        """Encode the label as its ASCII code, preserving sort order. Non-null values that are not one byte fail."""
        value = col(self.column)
        error_message = concat(lit(f"{self.column} must be one letter, not: "), value)
        return when(octet_length(value) != 1, raise_error(error_message)).otherwise(
            F.ascii(value)
        )

    def smallest(self) -> Column:
        """Aggregate to the minimum non-null value, aliased to the label's column name."""
        return decode_letter(F.min(self.number())).alias(self.column)

    def claim(self, day_col: str = "dt", newest_first: bool = False) -> Column:
        """Pack the day and value into a numeric sort key whose minimum is the smallest value on the earliest day.

        A value with a null day is treated as always known and sorts first. ``newest_first`` reverses the day order.
        """
        numeric_day = coalesce(col(day_col).cast("long"), lit(0))
        return (
            shiftleft(-numeric_day if newest_first else numeric_day, _LETTER_BITS)
            + self.number()
        )


# The feed's request parameters and their values: art-house or commercial, domestic or foreign.
ART_HOUSE = Label("multi_movie_yn", "multi", "multiMovieYn", "Y", "N")
DOMESTIC = Label("rep_nation_cd", "nation", "repNationCd", "K", "F")

LABELS = (ART_HOUSE, DOMESTIC)
LABEL_COLUMNS = tuple(label.column for label in LABELS)


def decode_letter(encoded: Column | str) -> Column:
    """Decode the letter from a label's ASCII code or packed sort key."""
    return char(pmod(encoded, lit(1 << _LETTER_BITS)))


def decode_day(sort_key: Column | str) -> Column:
    """Decode the day key from a packed sort key, or return null if the value is undated (always known)."""
    day = F.abs(shiftright(sort_key, _LETTER_BITS))
    return when(day > 0, lpad(day.cast("string"), 8, "0"))
