"""Split stored logs into batches by arrival time."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_micros, zeroifnull

from stubatlas.frames import fingerprint_agg


class LogExtent(NamedTuple):
    """A fingerprint of a log's row IDs, and its earliest and latest arrival times in epoch microseconds."""

    fingerprint: str
    first_arrival: int
    last_arrival: int

    def batch_number(self, n_batches: int) -> Column:
        """Bucket ``logged_at`` into equal-width intervals, numbered from 0."""
        interval_micros = (self.last_arrival - self.first_arrival) // n_batches + 1
        return floor(
            (unix_micros("logged_at") - self.first_arrival) / interval_micros
        ).cast("int")


def compute_log_extent(log: DataFrame, id_column: str) -> LogExtent:
    """Compute the log's extent in a single pass, reading only the ID and arrival time columns."""
    arrival_micros = unix_micros("logged_at")
    bounds = zeroifnull(F.min(arrival_micros)), zeroifnull(F.max(arrival_micros))
    return LogExtent(*log.agg(fingerprint_agg(id_column), *bounds).first())
