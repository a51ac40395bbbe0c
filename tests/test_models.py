"""The edge-time model is trained on early days only and beats the per-edge median later."""

from busclock.plans.models import baseline_error, eta_edge_model
from busclock.plans.sessions import SessionInputs, session_edge_times


def test_model_beats_median(spark, sf_mid):
    f = SessionInputs(spark, sf_mid)
    times = session_edge_times(f.visits, f.edges).cache()
    pred = eta_edge_model(times)
    assert pred.where("predicted_minutes is null").count() == 0
    model, base = baseline_error(times, pred)
    assert model <= base
