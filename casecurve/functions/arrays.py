"""Statistics over small arrays, such as the values in a week or a window frame."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_of_sorted(array_col: str) -> Column:
    """Return the median of a sorted numeric array, averaging the two middle values if its length is even.

    Spark's ``median`` keeps a hash table per group, which is far more expensive than sorting groups this small.
    """
    size = F.size(array_col)
    return (
        F.get(array_col, F.shiftright(size - 1, 1))
        + F.get(array_col, F.shiftright(size, 1))
    ) / 2
