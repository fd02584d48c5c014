"""Column expressions over the typed play log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields a play needs before it can enter the model.
REQUIRED_FIELDS = ["user_id", "song_id", "play_count", "last_played"]


def is_valid_play() -> Column:
    """A play usable by the model: song, count and time present, count above zero."""
    return (
        F.col("song_id").isNotNull()
        & F.col("play_count").isNotNull()
        & F.col("last_played").isNotNull()
        & (F.col("play_count") > 0)
    )


def has_missing_required() -> Column:
    """True when any required field of the row is null."""
    cond = F.lit(False)
    for name in REQUIRED_FIELDS:
        cond = cond | F.col(name).isNull()
    return cond


def is_nonpositive() -> Column:
    """True when play_count is present and not above zero."""
    return F.col("play_count").isNotNull() & (F.col("play_count") <= 0)


def null_cells(columns: list[str]) -> Column:
    """Number of null cells of one row over the given columns."""
    total = F.lit(0).cast("bigint")
    for name in columns:
        total = total + F.col(name).isNull().cast("bigint")
    return total
