"""Build any missing standard outputs."""

import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fleetgauge.jobs import consumption, forecast, fraud, ranking
from fleetgauge.models.consumption import QUICK, BoostingSettings
from fleetgauge.sources.outputs import VersionedOutput

OUTPUT_NAMES = (
    consumption.OUTPUT,
    fraud.OUTPUT,
    forecast.OUTPUT,
    ranking.OUTPUTS["short"],
)

log = logging.getLogger(__name__)


def build_missing_reports(
    entries: DataFrame,
    folder: str,
    output_names: Sequence[str] = OUTPUT_NAMES,
    settings: BoostingSettings = QUICK,
    rebuild: bool = False,
) -> dict[str, str]:
    """Build the model, alerts, forecast and ranking sequentially, returning a 'built' or 'kept' status for each.

    Complete outputs are skipped without refitting unless `rebuild` is set. Partially written outputs count as
    missing, so repeating the call resumes an interrupted run.
    """
    jobs: dict[str, Callable[[DataFrame, str], object]] = {
        consumption.OUTPUT: functools.partial(
            consumption.train_consumption, settings=settings
        ),
        fraud.OUTPUT: fraud.detect_fraud,
        forecast.OUTPUT: functools.partial(forecast.forecast_cost, days_ahead=365),
        ranking.OUTPUTS["short"]: ranking.rank_fleet,
    }
    statuses = {}
    for name in output_names:
        should_build = (
            rebuild
            or VersionedOutput(entries.sparkSession, folder, name).current() is None
        )
        if should_build:
            jobs[name](entries, folder)
        statuses[name] = "built" if should_build else "kept"
        log.info("%s: %s", name, statuses[name])
    return statuses
