"""Build SCD Type 2 dimensions from change logs with Apache Spark."""

from dimhistory.operators.constraints import ConstraintError
from dimhistory.session import build_session
from dimhistory.sources.change_log import ChangeLog
from dimhistory.sources.dimension import Dimension
from dimhistory.spec import DimensionSpec
from dimhistory.users import USERS
from dimhistory.versioning.schedule import Poll

__all__ = [
    "USERS",
    "ChangeLog",
    "ConstraintError",
    "Dimension",
    "DimensionSpec",
    "Poll",
    "build_session",
]
