"""Resumable backfill that loads all releases from their archives.

A quarter is marked as finished only after all four of its raw tables are written. Until then, any
run reloads it from scratch, overwriting partial output from an interrupted run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from filinglake.plans.loading import land_archives, load_landed
from filinglake.schemas import TABLE_KINDS, QUARTER_COLUMN
from filinglake.session import create_local_df, create_empty_df
from filinglake.sources.tables import BACKFILL_PROGRESS
from filinglake.sources.warehouse import Warehouse, collect_quarters

PROGRESS_SCHEMA = (
    f"run_no int, event string, {QUARTER_COLUMN} string, n_archives bigint"
)

# Quarters are loaded in batches, so a failure loses at most one batch of work.
QUARTERS_PER_BATCH = 4


class Backfill:
    """A single backfill run. All state from earlier runs is read from the progress table."""

    def __init__(self, warehouse: Warehouse, archives: DataFrame):
        self._warehouse = warehouse
        self._archives = archives
        self._run_no = 0
        self._blocks: DataFrame | None = None
        self._n_archives: dict[str, int] = {}

    def run(self, quarters_per_wave: int = QUARTERS_PER_BATCH) -> list[str]:
        """Load every unfinished quarter that has a usable archive, and return those quarters."""
        pending = self.start()
        for offset in range(0, len(pending), quarters_per_wave):
            batch = self.land(pending[offset : offset + quarters_per_wave])
            self.load(batch)
            self.finish(batch)
        return sorted(self._n_archives)

    def start(self) -> list[str]:
        """Record the start of the run and return the quarters that no earlier run has finished."""
        last_run, finished = (
            read_progress(self._warehouse)
            .agg(F.max("run_no"), collect_set(QUARTER_COLUMN))
            .first()
        )
        self._run_no = (last_run or 0) + 1
        self._record([(self._run_no, "started", None, None)])
        return [
            quarter
            for quarter in collect_quarters(self._archives)
            if quarter not in finished
        ]

    def land(self, quarters: Sequence[str]) -> list[str]:
        """Extract the quarters' archives and return the quarters that have a usable archive."""
        landed = land_archives(self._warehouse, self._archives, quarters)
        self._blocks = landed.blocks
        self._n_archives.update(landed.n_archives)
        return landed.quarters

    def load(self, quarters: Sequence[str], kinds: Sequence[str] = TABLE_KINDS) -> None:
        """Write raw tables for the given quarters, which must be from the last landed batch."""
        load_landed(self._warehouse, self._blocks, quarters, kinds)

    def finish(self, quarters: Sequence[str]) -> None:
        """Mark the quarters as fully loaded so that later runs skip them."""
        events = [
            (self._run_no, "finished", quarter, self._n_archives[quarter])
            for quarter in quarters
        ]
        self._record(events)

    def _record(self, events: Sequence[tuple]) -> None:
        events_df = create_local_df(self._warehouse.spark, events, PROGRESS_SCHEMA)
        self._warehouse.append(BACKFILL_PROGRESS, events_df)


def read_progress(warehouse: Warehouse) -> DataFrame:
    """Read the progress table: a ``started`` event per run and a ``finished`` event per quarter."""
    if not warehouse.exists(BACKFILL_PROGRESS):
        return create_empty_df(warehouse.spark, PROGRESS_SCHEMA)
    return warehouse.read(BACKFILL_PROGRESS, StructType.fromDDL(PROGRESS_SCHEMA))
