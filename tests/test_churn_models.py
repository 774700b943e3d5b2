"""Test type drift reporting for churn extracts and provide helpers for checking churn decision trees."""

import random

import pytest
from tablewright.plans.churn.extracts import extracts_path, load_extracts
from tablewright.plans.churn.sql import CLEANED_SUBSCRIBERS, EXTRACT_RECORDS

DELIVERED_SQL = f"""
SELECT coalesce(subscriber_id, 0), coalesce(churn, 0) AS label FROM (SELECT DISTINCT * FROM ({EXTRACT_RECORDS}))"""
LABELLED_SQL = f"SELECT * FROM ({CLEANED_SUBSCRIBERS}) WHERE churn IN (0, 1)"


def trace_decision_path(nodes, subscriber):
    node = nodes[1]
    yield node
    while node.feature:
        value = subscriber[node.feature]
        goes_left = (
            value in node.left_categories
            if node.threshold is None
            else value <= node.threshold
        )
        node = nodes[2 * node.node_id + (not goes_left)]
        yield node


def test_type_drift_is_reported(spark, tables, awkward_tables, caplog):
    assert load_extracts(spark, extracts_path(tables)).report == {"type_drift": {}}
    assert (
        load_extracts(spark, extracts_path(awkward_tables)).report["type_drift"]["age"]
        == "string"
    )
    assert "Inferred types differ" in caplog.text
