"""Evaluate a model against a simple baseline on a holdout set."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from rooftally.sources.filesystem import Folder

log = logging.getLogger(__name__)

# Hold out every fifth id. These houses are excluded from training but still get predictions.
HOLD_OUT_EVERY = 5

_METRICS_FILE = "evaluation.json"


def held_out() -> Column:
    """Return whether a house is in the holdout set. The split is deterministic across runs."""
    return (col("house_id") % HOLD_OUT_EVERY == 0).alias("held_out")


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline metrics averaged over the labelled holdout set; None if it is empty."""

    metric: str
    houses: int
    model: float | None
    baseline: float | None

    @classmethod
    def load(cls, folder: Folder) -> "Evaluation":
        return cls(**json.loads(folder.read_note(_METRICS_FILE)))


def evaluate(
    folder: Folder, labelled: DataFrame, metric: str, model: Column, baseline: Column
) -> Evaluation:
    """Average the model and baseline metrics over the holdout set, then log and save them."""
    stats = (
        labelled.filter(held_out())
        .select(count("*"), avg(model), avg(baseline))
        .first()
    )
    evaluation = Evaluation(metric, *stats)
    log.info("%s: %s", folder.path, evaluation)
    folder.write_note(_METRICS_FILE, json.dumps(asdict(evaluation)))
    return evaluation
