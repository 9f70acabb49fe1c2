"""Define, build, store and refresh data cubes on Spark."""

from cubeloom.jobs.cuboid_job import (
    run_csv_cuboid_job,
    run_cuboid_job,
    run_headed_csv_cuboid_job,
    run_json_cuboid_job,
)
from cubeloom.jobs.stored_cubes import StoredCube
from cubeloom.jobs.totals_job import (
    check_staged_total,
    run_json_totals_job,
    run_totals_job,
)
from cubeloom.plans.conditions import Condition
from cubeloom.plans.definition import CubeDefinition
from cubeloom.sources.folder import Folder
from cubeloom.sources.versioned import VersionedTable

__all__ = [
    "Condition",
    "CubeDefinition",
    "Folder",
    "StoredCube",
    "VersionedTable",
    "check_staged_total",
    "run_csv_cuboid_job",
    "run_cuboid_job",
    "run_headed_csv_cuboid_job",
    "run_json_cuboid_job",
    "run_json_totals_job",
    "run_totals_job",
]
