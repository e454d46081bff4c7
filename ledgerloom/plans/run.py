"""Entry point for running the full pipeline or resuming it from a later stage."""

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.errors import ConfigurationError, MissingInputError
from ledgerloom.functions.parsing import Notation
from ledgerloom.functions.sql import literal
from ledgerloom.functions.times import FILE_TIME
from ledgerloom.model.star import FACT_TABLE
from ledgerloom.plans import bronze, silver
from ledgerloom.plans.gold import star_exists, silver_to_gold
from ledgerloom.plans.publish import full_refresh
from ledgerloom.session import run_concurrently
from ledgerloom.sources.exports import list_files
from ledgerloom.storage.layers import replace_table, read_table_metadata
from ledgerloom.storage.scratch import scratch_scope
from ledgerloom.storage.warehouse import CreateMode, Warehouse, WriteMode

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "load")

# The stage at which each mode starts.
MODES = {"full": "bronze", "etl": "silver", "load": "load"}


@dataclass
class RunReport:
    """Per-stage status ('skipped', 'done', 'failed' or 'not_run') and output metrics."""

    statuses: dict[str, str]
    summaries: dict[str, dict[str, int]] = field(default_factory=dict)
    seconds: float = 0.0
    error: Exception | None = None

    def raise_on_failure(self) -> "RunReport":
        """Raise the error that stopped the run, if any."""
        if self.error is not None:
            raise self.error
        return self


@dataclass
class LedgerPipeline:
    """Ledger ETL pipeline. Stages share only persisted data, so a run can start at any stage.

    Attributes:
        lake: Root directory of the Bronze, Silver and Gold layers.
        warehouse: Warehouse that the star schema is published to.
        run_time: Timestamp recorded on all outputs of the run.
        sources: Configured institutions; required by the Bronze and Silver stages.
        downloads: Table of downloaded files; required by the Bronze stage.
        export_folder: Directory of existing exports, with one subdirectory per source. If set,
            the Silver stage reads them in place instead of the Bronze archive.
        export_files: Table of files that the Silver stage reads instead of the Bronze archive.
        unpack: Whether to also treat workbooks and ZIP archives as exports.
        run_date: As-of date in yyyy-MM-dd format. If set, the run reads only files up to and
            including that date, and writes Silver and Gold to their own `run_date` partitions.
        notation: Date and amount formats used by the entries.
        write, create: Write and table creation modes for the warehouse load.
    """

    lake: str
    warehouse: Warehouse
    run_time: datetime
    sources: DataFrame | None = None
    downloads: DataFrame | None = None
    export_folder: str | None = None
    export_files: DataFrame | None = None
    unpack: bool = False
    run_date: str | None = None
    notation: Notation = Notation()
    write: WriteMode = WriteMode.TRUNCATE
    create: CreateMode = CreateMode.IF_NEEDED

    def __post_init__(self) -> None:
        if self.run_date is not None:
            silver.parse_run_date(self.run_date)
        if self.export_folder and (self.run_date or self.unpack):
            raise ConfigurationError(
                "Dated runs and packed exports need the files in Bronze"
            )

    @property
    def bronze_path(self) -> str:
        return f"{self.lake}/bronze"

    @property
    def silver_path(self) -> str:
        return f"{self._layer('silver')}/ledger_entries.parquet"

    @property
    def gold_folder(self) -> str:
        return self._layer("gold")

    def _layer(self, name: str) -> str:
        return f"{self.lake}/{name}" + (
            f"/run_date={self.run_date}" if self.run_date else ""
        )

    def run(self, mode: str = "full") -> RunReport:
        """Run the pipeline in one of the `MODES`, raising the error of any failed stage."""
        if mode not in MODES:
            raise ValueError(
                f"The mode must be one of {', '.join(MODES)}, not {mode!r}"
            )
        return self.resume_from(MODES[mode]).raise_on_failure()

    def backfill(self, run_dates: Iterable[str]) -> dict[str, RunReport]:
        """Build Silver and Gold as of each run date, without publishing to the warehouse.

        A date without entries is reported as failed and writes nothing; other failures are raised.
        """
        pipelines = {day: replace(self, run_date=day) for day in run_dates}
        jobs = {
            day: partial(p.resume_from, "silver", "gold")
            for day, p in pipelines.items()
        }
        reports = run_concurrently(self.warehouse.spark, jobs)
        for report in reports.values():
            if not isinstance(report.error, MissingInputError):
                report.raise_on_failure()
        return reports

    def resume_from(self, start: str, end: str = STAGES[-1]) -> RunReport:
        """Run the `STAGES` from `start` through `end`; stop at and report the first failure."""
        if not {start, end} <= set(STAGES):
            raise ValueError(f"The stages must be among {', '.join(STAGES)}")
        pending = STAGES[STAGES.index(start) : STAGES.index(end) + 1]
        report = RunReport(
            {name: "not_run" if name in pending else "skipped" for name in STAGES}
        )
        handlers = dict(
            zip(STAGES, (self.land, self.consolidate, self.model, self.publish))
        )
        start_time = time.monotonic()
        for name in pending:
            try:
                with scratch_scope(self.warehouse.spark):
                    report.summaries[name] = handlers[name]()
            except Exception as error:
                log.error("Stage %s failed: %s", name, error)
                report.statuses[name], report.error = "failed", error
                break
            log.info("Stage %s is done: %s", name, report.summaries[name])
            report.statuses[name] = "done"
        report.seconds = time.monotonic() - start_time
        log.info("Ran for %.1f seconds: %s", report.seconds, report.statuses)
        return report

    def land(self) -> dict[str, int]:
        """Ingest the downloads into Bronze."""
        if self.downloads is None or self.sources is None:
            raise MissingInputError(
                "The Bronze stage needs the downloads and the sources"
            )
        stats_df = bronze.land_bronze(
            self.downloads, self.sources, self.bronze_path, self.run_time
        )
        ingest_counts_df = stats_df.selectExpr(
            "coalesce(sum(offered_files), 0) AS offered_files",
            "coalesce(sum(landed_files), 0) AS landed_files",
        )
        bronze_counts_df = bronze.list_bronze(
            self.warehouse.spark, self.bronze_path
        ).selectExpr("count(DISTINCT instituicao) AS institutions", "count(*) AS files")
        jobs = {"offered": ingest_counts_df.first, "listed": bronze_counts_df.first}
        totals = run_concurrently(self.warehouse.spark, jobs)
        return totals["offered"].asDict() | totals["listed"].asDict()

    def newest_ledgers(self) -> DataFrame:
        """Return the entries from each source's latest export, ready to write to Silver."""
        if self.sources is None:
            raise MissingInputError("The Silver stage needs the sources")
        if self.export_folder is not None:
            return silver.consolidate_folder(self.export_folder, self.sources)

        files, listing = self.export_files, None
        if files is None:
            files = bronze.read_archive(self.warehouse.spark, self.bronze_path)
            listing = bronze.list_bronze(self.warehouse.spark, self.bronze_path)
        if self.run_date is not None:
            cutoff_date = literal(silver.parse_run_date(self.run_date))
            listing = list_files(files).filter(f"date({FILE_TIME}) <= {cutoff_date}")
        if not self.unpack:
            return silver.consolidate(files, self.sources, listing)
        ledger, unreadable_df = silver.consolidate_packed(files, self.sources, listing)
        if skipped := replace_table(
            unreadable_df, f"{self._layer('silver')}/unreadable"
        ).count():
            log.warning("%d packed exports could not be opened", skipped)
        return ledger

    def consolidate(self) -> dict[str, int]:
        """Overwrite Silver with each source's latest export."""
        spark = self.warehouse.spark
        ledger = self.newest_ledgers()
        if self.run_date is not None and ledger.isEmpty():
            raise MissingInputError(f"No source had an entry on {self.run_date}")
        silver.write_silver(ledger, self.silver_path, self.run_time)
        institutions = silver.read_institution_list(spark, self.silver_path)
        empty_source_count = self.sources.join(
            institutions, "instituicao", "left_anti"
        ).count()
        if empty_source_count:
            log.warning(
                "%d sources have no usable export, or an empty one", empty_source_count
            )
        row_count = read_table_metadata(spark, self.silver_path)["num_linhas"]
        return {
            "tables": 1,
            "rows": row_count,
            "sources_without_entries": empty_source_count,
        }

    def model(self) -> dict[str, int]:
        """Overwrite Gold with a star schema built from the persisted Silver table."""
        star = silver_to_gold(
            self.warehouse.spark,
            self.silver_path,
            self.gold_folder,
            self.run_time,
            self.notation,
        )
        return {
            "tables": len(star.tables),
            "institutions": star.row_counts["dim_instituicao"],
            "rows": star.row_counts[FACT_TABLE],
        }

    def publish(self) -> dict[str, int]:
        """Load the persisted Gold tables into the warehouse."""
        if not star_exists(self.warehouse.spark, self.gold_folder):
            raise MissingInputError(f"{self.gold_folder} holds no finished star")
        loads = full_refresh(self.warehouse, self.gold_folder, self.write, self.create)
        return {"tables": len(loads)}
