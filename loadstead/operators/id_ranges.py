"""Id range partitioning, so that a batch of recent ids reads only the recent segments of a keyed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstead.operators.frames import collect_small

# Each range covers about four million ids. Range numbers wrap modulo RANGES, which bounds the number of segments
# however sparse the ids are.
RANGE_BITS = 22
RANGES = 1024


def id_range(key: str) -> Column:
    """Return the id's range number as a string."""
    return F.coalesce(
        F.pmod(F.shiftright(key, RANGE_BITS), F.lit(RANGES)), F.lit(0)
    ).cast("string")


def touched_ranges(batch: DataFrame, key: str) -> set[str]:
    """Return the ranges that contain at least one id from the batch."""
    return {
        range_id
        for (range_id,) in collect_small(
            batch.select(id_range(key)).distinct(), "id ranges", RANGES
        )
    }
