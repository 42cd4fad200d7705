"""One surface per variogram model, against a plan whose setting is that model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linktherm.plans.stations import StationPlan
from linktherm.plans.surface import SurfacePlan
from linktherm.settings import PipelineSettings


def test_surfaces_by_model_equal_those_of_the_setting(spark, tiny):
    base = StationPlan(spark, tiny, PipelineSettings(nx=12, ny=12))
    few = base.predictions.where(F.dayofmonth("round_end") == 5)
    found = SurfacePlan(base, predictions=few).surfaces_by_model(("gaussian", "linear", "power")).toPandas()
    assert set(found["variogram_model"]) == {"gaussian", "linear", "power"}
    other = StationPlan(spark, tiny, PipelineSettings(nx=12, ny=12, variogram_model="power"), metadata_from=base)
    alone = SurfacePlan(other, predictions=few).surface().toPandas()
    both = alone.merge(found[found["variogram_model"] == "power"], on=["round_end", "i", "j"], suffixes=("", "_found"))
    assert len(both) == len(alone) == len(found) / 3 > 0
    assert both["air_temp_found"].to_numpy() == pytest.approx(both["air_temp"].to_numpy(), abs=1e-6)
