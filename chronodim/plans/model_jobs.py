"""Model jobs: termination risk of active employees on the run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronodim.models import termination_risk as TR
from chronodim.operators import events as E
from chronodim.plans import common


def termination_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of termination within twelve months for employees active on the run date.

    Trained on half-yearly snapshots from the first day with staged hours up to a year before
    the run date, so every training label has its full twelve-month horizon.
    """
    dim = common.full_dimension(spark, data_dir)
    hours = common.work_hours(spark, data_dir)
    events = E.distinct_events(common.event_log(spark, data_dir))
    return TR.termination_risk(dim, hours, events, common.AS_OF, common.HOURS_START)
