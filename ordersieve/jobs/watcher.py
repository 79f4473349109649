"""Poll an input folder for changes; an external scheduler triggers each poll."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordersieve.jobs.cleaning import RunOptions, clean_files
from ordersieve.jobs.run import Run
from ordersieve.operators.manifest import diff_manifest, poll_action, work_set
from ordersieve.session import check_cluster
from ordersieve.sources.folder import InputFolder, input_files
from ordersieve.sources.tables import create_empty_df
from ordersieve.sources.watch_state import WatchState, load_state, save_state
from ordersieve.workspace import checkpoint_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollPlan:
    """The file listing and planned action for one poll.

    Attributes:
        action: ``baseline``, ``skip``, ``incremental`` or ``full``.
        listing: the input files at the time of the poll.
        files: the ``file_name``, ``cause`` and ``size`` of each file to clean.
        summary: the summary of the cleaning run, or None if no run has taken place.
    """

    action: str
    listing: DataFrame
    files: DataFrame
    summary: dict | None = None


def plan_poll(listing_df: DataFrame, state: WatchState | None) -> PollPlan:
    """Diff a listing against the saved state and return a cleaning plan without executing it."""
    current_df = input_files(listing_df)
    if state is None:
        empty_df = create_empty_df(
            listing_df.sparkSession, "file_name string, cause string, size bigint"
        )
        return PollPlan("baseline", current_df, empty_df)
    changes_df, metrics = checkpoint_with_metrics(
        diff_manifest(current_df, state.manifest, state.seen), action=poll_action()
    )
    existing_df = changes_df.where(col("change") != "removed")
    return PollPlan(
        metrics["action"], existing_df, work_set(changes_df, metrics["action"])
    )


def poll_folder(
    folder: InputFolder,
    run: Run,
    fallback_state: WatchState | None = None,
    options: RunOptions = RunOptions(),
) -> PollPlan:
    """Diff the folder against the saved state, clean the planned files and save the new state.

    ``fallback_state`` is used until this output folder has its own state. With neither, the
    listing is saved as a baseline and nothing is cleaned. The state is saved only after a
    successful run, so the next poll picks up any work left by an interrupted one.
    """
    state_dir = f"{run.output_dir}/watch_state"
    plan = plan_poll(
        folder.listing(), load_state(folder.spark, state_dir) or fallback_state
    )
    logger.info("The poll's action is %s", plan.action)
    if plan.action == "skip":
        return plan

    # For a baseline, or after the last file is removed, only the state needs saving.
    if not plan.files.isEmpty():
        check_cluster(folder.spark)
        summary = clean_files(folder, plan.files.select("file_name"), run, options)
        plan = replace(plan, summary=summary)
    save_state(state_dir, plan.listing)
    return plan
