"""Model invariants: learners beat the majority class on category, and saved
models predict the same after reloading."""

import os
from caseflow.plans import modeling
from caseflow.plans.cleaning import cleaned_tickets


def _majority_share(preds):
    counts = preds.groupBy("actual").count().collect()
    return max(r["count"] for r in counts) / sum(r["count"] for r in counts)


def test_missing_component_is_named(spark, scratch):
    import pytest
    with pytest.raises(FileNotFoundError) as err:
        modeling.load_triage(spark, os.path.join(scratch, "nothing"))
    for c in modeling.TRIAGE_COMPONENTS:
        assert c in str(err.value)


def test_targets_share_the_work_on_texts(spark, monkeypatch):
    """Both targets ask at the same time, terms are extracted once, and every row has its own metadata."""
    rows = [(i, f"word{i % 3} common", "AB"[i % 2], "HL"[i // 2 % 2], ["x", "y", "z", None][i % 4], float(i)) for i in range(40)]
    cleaned = spark.createDataFrame(rows, "ticket_id bigint, issue_description string, category string, priority string, "
                                          "product string, customer_age double")
    calls, with_terms = [], modeling.X.with_terms
    monkeypatch.setattr(modeling.X, "with_terms", lambda *args: calls.append(args) or with_terms(*args))
    monkeypatch.setattr(modeling, "cleaned_tickets", lambda *args: cleaned)
    monkeypatch.setattr(modeling, "input_version", lambda *args: "tickets of this test")
    found = modeling.for_targets(lambda target: modeling.shared_features(spark, "", target))
    assert len(calls) == 1
    for features in found.values():
        for row in features.frame.collect():
            product = rows[row["ticket_id"]][4]
            metadata = row["features"].toArray()[len(features.tfidf.terms):].tolist()
            assert metadata == [float(row["ticket_id"]), product == "y", product == "z"]
