"""Label rules shared by every job.

A valid label is an integer class 0..C-1; NULL, -1 and anything else mean
unknown.  Classes are written as letters on output: 0 -> 'A', 22 -> 'W'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_CLASSES = 23


def valid_label(col: str | Column = "label", n_classes: int = N_CLASSES) -> Column:
    """The label when it is a known class, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(0, n_classes - 1), c.cast("int"))


def class_letter(col: str | Column) -> Column:
    """Class index to letter: 0 -> 'A'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char(c.cast("long") + F.lit(65))
