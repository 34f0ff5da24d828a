"""Model versions, promotion, retraining and the table of runs."""

import pytest

from rentforge.operators import models, splits
from rentforge.operators.boosting import fit_forests
from rentforge.operators.models import  predict
from rentforge.plans import common as C
from rentforge.plans import comparison


def test_folds_are_fitted_together_with_the_model(spark, sf0001, monkeypatch):
    fitted_at_once = []
    monkeypatch.setattr(models, "fit_forests", lambda *args, **kw: fitted_at_once.append(len(args[2])) or fit_forests(*args, **kw))
    rows = splits.group_kfold(C.modelling_rows(spark, sf0001), "postal_code", 3)
    spec = models.boosted_trees_spec(n_trees=2)
    bundles, radius = comparison.fit_with_radius([("all", rows, spec, None)], rows, spec, 3)
    assert fitted_at_once == [4] and list(bundles) == ["all"]
