"""Cleaning, auditing and analysing labelled network flows on Spark."""

from flowsieve.plans.cleaning import FlowCleaning, clean_flows
from flowsieve.rules import FLOW_RULES, CleaningRules
from flowsieve.session import build_session

__all__ = [
    "FLOW_RULES",
    "CleaningRules",
    "FlowCleaning",
    "build_session",
    "clean_flows",
]
