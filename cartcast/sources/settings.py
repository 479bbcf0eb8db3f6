"""Per-shop job settings: the lengths of the training and prediction windows."""

from datetime import date

from pyspark.sql import functions as F

from cartcast.days import Schedule
from cartcast.operators.frames import literal_frame
from cartcast.sources.catalog import SETTINGS
from cartcast.sources.warehouse import Warehouse

COMPONENT = "shopping_stage"
PARAMETERS = ("training_interval", "prediction_interval")


def store_intervals(warehouse: Warehouse, schedule: Schedule) -> None:
    rows = [(COMPONENT, name, str(getattr(schedule, name))) for name in PARAMETERS]
    warehouse.table(SETTINGS).upsert(
        literal_frame(warehouse.spark, rows, SETTINGS.columns)
    )


def load_schedule(warehouse: Warehouse, run_day: date) -> Schedule:
    """Load the schedule for ``run_day``, using defaults for intervals that are not stored."""
    predicate = (F.col("component") == COMPONENT) & F.col("parameter").isin(*PARAMETERS)
    settings = warehouse.read(SETTINGS).where(predicate).collect()
    return Schedule(run_day, **{row.parameter: int(row.value) for row in settings})
