"""Retrain the network and deploy the new version."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartcast.analysis.distributions import compute_exact_bounds
from cartcast.model.examples import TrainingExamples
from cartcast.model.network import Design, Network
from cartcast.model.training import train
from cartcast.operators.completeness import Features
from cartcast.operators.vectors import BOUNDS, collect_bounds
from cartcast.plans import stages
from cartcast.plans.progress import RunProgress
from cartcast.sources.catalog import MODEL_WEIGHTS
from cartcast.sources.inputs import TableSource
from cartcast.sources.settings import load_schedule
from cartcast.sources.warehouse import Warehouse


class Release(NamedTuple):
    """A stored network and its version number, which increments with each deployment."""

    version: int
    network: Network


def load_current_release(warehouse: Warehouse) -> Release:
    """Load the deployed network. Fails if its weights do not match its stored config."""
    table = warehouse.table(MODEL_WEIGHTS)
    weights = table.read()
    return Release(table.version, Network.load(weights))


def retrain(
    warehouse: Warehouse,
    reports: TableSource,
    run_day: date,
    design: Design = Design(),
    refit_bounds: bool = False,
    allow_untrained: bool = False,
) -> None:
    """Train on the run's training window and replace the stored network.

    Inference must use the same feature scaling as training, so the network config and any refitted
    bounds are stored as rows of the weights table and updated atomically with the weights.
    A network that cannot be reloaded is rejected. So is one with no training sessions, unless
    ``allow_untrained`` is set.
    """
    days = load_schedule(warehouse, run_day).training_window
    refitted_bounds = (
        collect_bounds(compute_exact_bounds(reports, days)) if refit_bounds else {}
    )
    examples = TrainingExamples.build(
        Features.parsed(reports, days), design.lookahead, BOUNDS | refitted_bounds
    )
    if not allow_untrained and examples.sessions.isEmpty():
        raise ValueError(
            f"There are no complete sessions from {days.first} to {days.last}"
        )
    [network] = train(examples, [design])
    weights = replace(network, refitted_bounds=refitted_bounds).to_table(
        warehouse.spark
    )
    Network.load(weights)
    warehouse.table(MODEL_WEIGHTS).overwrite(weights)


def release(
    warehouse: Warehouse,
    reports: TableSource,
    day: date,
    design: Design,
    allow_untrained: bool = False,
) -> tuple[Release, DataFrame]:
    """Retrain a network with refitted bounds, publish it, and score the visitors of ``day``.

    The previous version stays deployed until the new one is fully published. Scoring uses the
    network reloaded from the warehouse, and a restart does not repeat completed training. Returns
    the loaded release and its scores.
    """
    run_day = day + timedelta(1)
    publish = partial(retrain, refit_bounds=True, allow_untrained=allow_untrained)
    with RunProgress(warehouse, f"release of {design} for {day}") as progress:
        progress.once("publish", lambda: publish(warehouse, reports, run_day, design))
        current_release = load_current_release(warehouse)
        window = load_schedule(warehouse, run_day).feature_window
        bounds = current_release.network.bounds
        progress.once(
            f"prepare for version {current_release.version}",
            lambda: stages.prepare_scoring(warehouse, reports, window, bounds),
        )
        return current_release, stages.score_visitors(
            warehouse, current_release.network, [day]
        )
