"""One-hot encode feature table rows as bitsets, with one bit set for each column's value.

Rows are equal if and only if their bitsets are. A bitwise OR across rows gives the observed values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.plans.appointments import LABELS
from turnout.plans.layout import COLUMNS, FEATURE_LEVELS

_LEVELS = dict.fromkeys(LABELS, (0, 1)) | FEATURE_LEVELS
_COLUMN_BITS = max(map(len, _LEVELS.values()))
_COLUMNS_PER_WORD = 63 // _COLUMN_BITS

N_WORDS = -(-len(COLUMNS) // _COLUMNS_PER_WORD)


def level_bit(column: str, value: object) -> int:
    """Return the bit index of a column value, at 64 bits per word."""
    word_index, column_offset = divmod(COLUMNS.index(column), _COLUMNS_PER_WORD)
    return 64 * word_index + _COLUMN_BITS * column_offset + _LEVELS[column].index(value)


def column_mask(column: str) -> tuple[int, int]:
    """Return a column's word index and the bitmask covering all its values in that word."""
    word_index, bit_offset = divmod(level_bit(column, _LEVELS[column][0]), 64)
    return word_index, (2**_COLUMN_BITS - 1) << bit_offset


def level_bits() -> Column:
    """Encode a row as ``bits``, an array of longs. Values not in the layout raise an error."""

    def build_bit_sql(column: str) -> str:
        cases = (
            f"WHEN {column} <=> {'NULL' if value is None else repr(value)}"
            f" THEN {1 << level_bit(column, value) % 64}L"
            for value in _LEVELS[column]
        )
        return f"CASE {' '.join(cases)} ELSE raise_error('{column} has an unlisted value') END"

    columns_by_word = (
        COLUMNS[i * _COLUMNS_PER_WORD : (i + 1) * _COLUMNS_PER_WORD]
        for i in range(N_WORDS)
    )
    return F.array(
        *(
            F.expr(" | ".join(map(build_bit_sql, columns)))
            for columns in columns_by_word
        )
    ).alias("bits")
