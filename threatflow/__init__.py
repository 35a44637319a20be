"""Web-threat analytics on Spark: traffic spikes, page assets and blocking decisions."""

from threatflow.config import AnomalyRule, Retention, Settings, SeverityScale
from threatflow.sources.inputs import InputError, Inputs
from threatflow.sources.warehouse import Warehouse

__all__ = [
    "AnomalyRule",
    "InputError",
    "Inputs",
    "Retention",
    "Settings",
    "SeverityScale",
    "Warehouse",
]
