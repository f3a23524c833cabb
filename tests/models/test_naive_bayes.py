import pytest

from fixcast.models.naive_bayes import PARAMETER_SCHEMA, NaiveBayesModel
from fixcast.session import create_local_df
from tests.support import rows

MODEL = NaiveBayesModel((3, 1), {"x": [(0.0, 1.0), (1.0, 1.0)]})


def test_scoring_handles_likelihood_underflow_and_null_features(spark):
    scored = MODEL.score(create_local_df(spark, [(-1e6,), (1e6,), (None,)], "x double"))
    assert rows(scored.drop("margin")) == [
        (None, pytest.approx(0.25), 0),
        (-1e6, 0.0, 0),
        (1e6, 1.0, 1),
    ]


def test_model_round_trips_through_parameters(spark):
    assert (
        NaiveBayesModel.from_parameters(
            create_local_df(spark, MODEL.parameters(), PARAMETER_SCHEMA).collect()
        )
        == MODEL
    )
