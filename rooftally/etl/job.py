"""End-to-end batch job: raw feeds to a loaded warehouse and its figure tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from rooftally.analytics.figures import write_figure_tables
from rooftally.audit.log import Phase
from rooftally.etl import clean, extract
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.storage import read_text_file, write_text_file
from rooftally.plans.workspace import Workspace
from rooftally.sources.feeds import RawFeeds
from rooftally.warehouse.loading import Warehouse
from rooftally.warehouse.model import build_star, read_star
from rooftally.warehouse.star import Star


class StageFailed(RuntimeError):
    """Raised when a stage of the batch job fails. The original exception is chained as the cause."""

    def __init__(self, stage: str, error: Exception) -> None:
        super().__init__(f"the {stage} stage failed: {error}")
        self.stage = stage


def run_etl(
    feeds: RawFeeds,
    workspace: Workspace,
    warehouse: Warehouse | None = None,
    rules: clean.CleaningRules = clean.DEFAULT_RULES,
    resume: bool = False,
) -> Star:
    """Run the extract, clean, model, load and figures stages, and return the loaded star schema.

    The warehouse defaults to a location inside the workspace. The first stage failure aborts the run with
    :class:`StageFailed`. Every stage overwrites its own output, so reruns are idempotent apart from the
    append-only audit log. With ``resume``, an incomplete run for the same run date restarts from the
    stage where it stopped. This assumes that the feeds and rules have not changed.
    """
    warehouse = warehouse or Warehouse(workspace.spark, workspace.path("warehouse"))
    stages = _Stages(feeds, workspace, warehouse, rules).in_order()
    progress_path = workspace.path("progress.txt")

    pending_stages = list(stages)
    if resume:
        last_run_date, _, last_stage = read_text_file(
            workspace.spark, progress_path
        ).partition(" ")
        if last_run_date == workspace.run_date.isoformat() and last_stage in stages:
            pending_stages = pending_stages[pending_stages.index(last_stage) :]

    for stage_name in pending_stages:
        write_text_file(
            workspace.spark, progress_path, f"{workspace.run_date} {stage_name}"
        )
        try:
            stages[stage_name]()
        except Exception as error:
            workspace.audit.record(
                Phase.FAILED, stage_name, None, None, f"{type(error).__name__}: {error}"
            )
            raise StageFailed(stage_name, error) from error
        finally:
            workspace.audit.flush()
    write_text_file(workspace.spark, progress_path, f"{workspace.run_date} finished")
    return warehouse.star()


def clean_extracts(
    workspace: Workspace, rules: clean.CleaningRules = clean.DEFAULT_RULES
) -> None:
    """Build the clean listings and the processed price index from the extract stage's output."""
    run_concurrently(
        workspace.spark,
        lambda: clean.run_cleaning(extract.union_extracts(workspace), workspace, rules),
        lambda: clean.write_price_index(
            extract.read_raw_price_index(workspace), workspace
        ),
    )
    clean.log_price_index(workspace)


@dataclass
class _Stages:
    """The pipeline stages. Each reads either the raw feeds or the previous stage's persisted output."""

    feeds: RawFeeds
    workspace: Workspace
    warehouse: Warehouse
    rules: clean.CleaningRules

    def in_order(self) -> dict[str, Callable[[], None]]:
        return {
            stage.__name__: stage
            for stage in (self.extract, self.clean, self.model, self.load, self.figures)
        }

    def extract(self) -> None:
        extract.run_extraction(self.feeds, self.workspace)

    def clean(self) -> None:
        clean_extracts(self.workspace, self.rules)

    def model(self) -> None:
        build_star(clean.read_clean_listings(self.workspace), self.workspace)

    def load(self) -> None:
        self.warehouse.refresh(read_star(self.workspace), self.workspace.audit)

    def figures(self) -> None:
        write_figure_tables(self.warehouse.star(), self.workspace)
