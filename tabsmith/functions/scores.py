"""Column expressions for classifier output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, nanvl, nullif, regexp_extract, when

from tabsmith.functions.text import escape_regex_chars

# Matches a class label formatted from an integer or double column.
_CLASS_LABEL_PATTERN = r"([0-9]{1,9})(?:\.0)?"


def positive_score(probabilities: Column | str) -> Column:
    """Return the positive-class probability (index 1), or null if it is absent or not finite."""
    score = get(probabilities, 1)
    return when(F.abs(score) < float("inf"), score)


def apply_threshold(score: Column | str, threshold: float) -> Column:
    """Return 1 if the score is at least the threshold, 0 if lower, and null if missing."""
    return (nanvl(score, lit(None).cast("double")) >= float(threshold)).cast("int")


def parse_label_and_prediction(
    text: Column | str, delimiter: str = "_"
) -> tuple[Column, Column]:
    """Parse the label and prediction from a string such as ``11_3`` or ``1.0_1``.

    Both are null unless the entire string matches. Whitespace is not trimmed.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    pattern = rf"\A{_CLASS_LABEL_PATTERN}{escape_regex_chars(delimiter)}{_CLASS_LABEL_PATTERN}\z"
    label, prediction = (
        nullif(regexp_extract(text, pattern, group), lit("")).cast("int")
        for group in (1, 2)
    )
    return label, prediction
