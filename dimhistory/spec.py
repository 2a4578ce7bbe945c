"""Loader configuration that defines the role of each change log column."""

from dataclasses import dataclass
from datetime import datetime

# The watermark of an empty dimension. Rows with a timestamp at or before it are never loaded.
MIN_WATERMARK = datetime(1900, 1, 1)

# Metadata columns that a dimension adds to the change log payload.
VALIDITY_COLUMNS = ("actual_from", "actual_to", "is_actual")
VERSION_COLUMNS = ("id", *VALIDITY_COLUMNS)


@dataclass(frozen=True)
class DimensionSpec:
    """The roles of a change log's columns.

    Attributes:
        key: The business key. A key containing a null matches no stored version.
        sequence: The ``timestamp_ntz`` column that orders the records for a key.
        tracked: Columns whose changes create a new version.
        carried: Columns that are copied into a new version but never compared.
        tie_break: Columns that order records with the same sequence value; the greatest wins.
        required: Non-nullable columns. A null fails the load before anything is written.
    """

    key: tuple[str, ...]
    sequence: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.key or not self.tracked:
            raise ValueError(
                "a dimension needs at least one key column and one tracked column"
            )
        if len(set(self.payload)) != len(self.payload):
            raise ValueError(f"a column may have only one role: {self.payload}")
        if reserved := set(self.payload) & {*VERSION_COLUMNS, "action"}:
            raise ValueError(
                f"the loader uses these column names itself: {sorted(reserved)}"
            )
        if invalid := [
            name for name in self.payload if not name.isidentifier() or name[0] == "_"
        ]:
            raise ValueError(
                f"column names must be plain words that start with a letter: {invalid}"
            )
        if unknown := set(self.required) - set(self.payload):
            raise ValueError(f"required columns must have a role: {sorted(unknown)}")

    @property
    def payload(self) -> tuple[str, ...]:
        """All columns that a version copies from its log row."""
        return (*self.key, *self.tracked, *self.carried, self.sequence)

    @property
    def order(self) -> tuple[str, ...]:
        """The columns that sort a key's records from oldest to newest."""
        return (self.sequence, *self.tie_break)

    def payload_in(self, columns: list[str]) -> list[str]:
        """Return the payload columns in the order they appear in ``columns``."""
        if missing := set(self.payload) - set(columns):
            raise ValueError(f"the table lacks the columns {sorted(missing)}")
        return [name for name in columns if name in self.payload]
