"""Import channels, which identify the source and scope of a delivery."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Import sources. Each assigns its delivery ids independently.
FEED = "import_lines"
FILES = "files"
STREAM = "stream"

# Import scopes. A single table's name is also a valid scope.
ALL_TABLES = "all"
VALID_LINES = "good_lines"


class Channel(NamedTuple):
    """The source that assigned a delivery's id, and the scope of the import.

    A delivery is identified by its channel and id. Both are recorded on loaded rows and in all logs.
    """

    source: str = FEED
    scope: str = ALL_TABLES

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.lit(value) for name, value in self._asdict().items()}
        )

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to this channel's rows and drop the channel columns."""
        matches_channel = (F.col("source") == self.source) & (
            F.col("scope") == self.scope
        )
        return df.where(matches_channel).drop(*self._fields)
