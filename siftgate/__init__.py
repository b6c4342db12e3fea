"""Incremental data-quality checks for versioned business tables, on Spark."""

from siftgate.entities import ENTITIES, PAYMENT, PROJECT, REQUEST, Entity
from siftgate.operators.enrich import LatestChild, Lookup, ParentProbe
from siftgate.plans.checking import preview_rule_results
from siftgate.plans.maintenance import apply_decisions, catch_up, expire_state
from siftgate.plans.quality_run import run_quality_job
from siftgate.plans.tables import exported_state
from siftgate.runs import Run
from siftgate.session import build_session
from siftgate.sources.state import StateStore
from siftgate.sources.warehouse import Warehouse

__all__ = [
    "ENTITIES",
    "PAYMENT",
    "PROJECT",
    "REQUEST",
    "Entity",
    "LatestChild",
    "Lookup",
    "ParentProbe",
    "Run",
    "StateStore",
    "Warehouse",
    "apply_decisions",
    "build_session",
    "catch_up",
    "expire_state",
    "exported_state",
    "preview_rule_results",
    "run_quality_job",
]
