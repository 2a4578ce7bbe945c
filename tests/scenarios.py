"""Incremental load scenarios with hand-computed expected SCD2 histories."""

from dimhistory.spec import MIN_WATERMARK
from tests.support import image

# Each scenario lists the log rows that arrive before each load cycle, then the expected versions
# ordered by id as (user, first name, start minute, end minute).
SCENARIOS = {
    "only the newest image of a cycle counts": (
        [[image(1, "A", 1), image(1, "B", 2)], [image(1, "C", 3), image(1, "B", 4)]],
        [(1, "B", 2, None)],
    ),
    "going back across cycles opens versions": (
        [[image(1, "Ann", 1)], [image(1, "ann ", 2)], [image(1, "Ann", 3)]],
        [(1, "Ann", 1, 2), (1, "ann ", 2, 3), (1, "Ann", 3, None)],
    ),
    "rows at or below the mark are never loaded": (
        [[image(1, "A", 5)], [image(2, "A", 3), image(1, "B", 5)]],
        [(1, "A", 5, None)],
    ),
    "rows without a real stamp are never loaded": (
        [[image(1, "A", None), image(2, "A", 1, ts_db=MIN_WATERMARK)]],
        [],
    ),
    "an unchanged row masks older ones but does not move the mark": (
        [[image(1, "A", 1)], [image(1, "A", 5)], [image(1, "B", 3), image(2, "A", 3)]],
        [(1, "A", 1, None), (2, "A", 3, None)],
    ),
    "the higher id wins a tie": (
        [[image(1, "B", 1), image(1, "A", 1)]],
        [(1, "A", 1, None)],
    ),
    "null keys are one group and match nothing": (
        [[image(None, "A", 1), image(None, "B", 2)], [image(None, "B", 3)]],
        [(None, "B", 2, None), (None, "B", 3, None)],
    ),
    "successors get their ids before new keys": (
        [[image(2, "A", 1)], [image(1, "A", 2), image(2, "B", 3)]],
        [(2, "A", 1, 3), (2, "B", 3, None), (1, "A", 2, None)],
    ),
}
