"""Promote the schema and content of CMS databases between named environments with Spark."""

from envpromote.common.locations import Location
from envpromote.common.session import build_session
from envpromote.plans.backups import restore
from envpromote.plans.replace import replace_content
from envpromote.plans.workspace import Workspace
from envpromote.sources.fleet import Fleet
from envpromote.sources.fleet_releases import ReleasedFleet, open_fleet

__all__ = [
    "Fleet",
    "Location",
    "ReleasedFleet",
    "Workspace",
    "build_session",
    "open_fleet",
    "restore",
]
